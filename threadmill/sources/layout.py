"""Data lake directory layout. Each run date is a full snapshot of the forum with its own directories::

<root>/raw/<run_date>/<Source>.xml                          a file, or a directory of part files
<root>/parquet/<run_date>/<table>.parquet                   the typed snapshot
<root>/quarantine/run_date=<run_date>/source_name=<Source>  lines that could not be loaded
<root>/reports/<run_date>/<report>.parquet                  published reports
<root>/manifests/<run_date>.json                            an inferred manifest
<root>/removed/<run_date>/<table>.parquet                   rows removed during curation
<root>/_staging/<run>                                       in-progress table writes
<root>/_replaced/<run>                                      backups of output replaced by a run
"""

from __future__ import annotations

from datetime import date

RAW_SUFFIX = ".xml"


def raw_root(root: str) -> str:
    """Return the raw data root, which has one subdirectory per run date."""
    return f"{root}/raw"


def raw_folder(root: str, run_date: date) -> str:
    """Return the directory of raw files for a run date."""
    return f"{raw_root(root)}/{run_date}"


def raw_file(root: str, run_date: date, source_name: str) -> str:
    """Return the path of a source's XML export."""
    return f"{raw_folder(root, run_date)}/{source_name}{RAW_SUFFIX}"


def snapshot_folder(root: str, run_date: date) -> str:
    """Return the directory of typed snapshot tables for a run date."""
    return f"{root}/parquet/{run_date}"


def snapshot_table(root: str, run_date: date, table_name: str) -> str:
    """Return the path of a typed snapshot table."""
    return f"{snapshot_folder(root, run_date)}/{table_name}.parquet"


def quarantine_table(root: str) -> str:
    """Return the path of the quarantine table, which is partitioned by run date and source."""
    return f"{root}/quarantine"


def quarantine_partition(root: str, run_date: date, source_name: str) -> str:
    """Return the path of the quarantine partition for one raw file."""
    return f"{quarantine_table(root)}/run_date={run_date}/source_name={source_name}"


def report_table(root: str, run_date: date, report_name: str) -> str:
    """Return the path of a published report."""
    return f"{root}/reports/{run_date}/{report_name}.parquet"


def inferred_manifest(root: str, run_date: date) -> str:
    """Return the path of the manifest inferred from a run date's files."""
    return f"{root}/manifests/{run_date}.json"


def removed_rows_table(root: str, run_date: date, table_name: str) -> str:
    """Return the path of the rows removed from a table during curation."""
    return f"{root}/removed/{run_date}/{table_name}.parquet"


def staging_folder(root: str, run_id: str) -> str:
    """Return the directory where a run stages its tables before publishing them."""
    return f"{root}/_staging/{run_id}"


def backup_folder(root: str, run_id: str) -> str:
    """Return the directory where a run backs up the output it replaces."""
    return f"{root}/_replaced/{run_id}"

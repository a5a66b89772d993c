"""Read raw export lines from either a line archive or a lake's raw files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.frames import union_all
from threadmill.sources import filesystem, raw_files
from threadmill.sources.documents import read_documents
from threadmill.sources.line_archive import archive_path, read_archive
from threadmill.sources.tables import write_table
from threadmill.sources.workspace import generate_temp_path


def open_lines(
    spark: SparkSession, data_dir: str, *run_dates: date, free_layout: bool = False
) -> DataFrame:
    """Read unparsed lines as ``(line_id, run_date, source_name, line)`` for the given run dates (all by default).

    ``data_dir`` either contains a line archive or is the root of a lake with raw files. With ``free_layout``,
    raw files are read as XML documents, and each row element in a well-formed document becomes one line.
    """
    if not free_layout and filesystem.exists(spark, archive_path(data_dir)):
        return read_archive(spark, data_dir, *run_dates)
    dates_to_read = run_dates or raw_files.find_run_dates(spark, data_dir)
    if not dates_to_read:
        raise FileNotFoundError(f"{data_dir} has no raw files")
    reader = _read_row_elements if free_layout else raw_files.read_export
    return union_all(reader(spark, data_dir, run_date) for run_date in dates_to_read)


def open_lines_by_source(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    """Like :func:`open_lines`, for per-source reads. Archived lines are first copied to a table partitioned by source."""
    lines = open_lines(spark, data_dir, run_date)
    if filesystem.exists(spark, archive_path(data_dir)):
        return write_table(
            lines, generate_temp_path(spark, "lines"), partition_by=["source_name"]
        )
    return lines


def _read_row_elements(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    return raw_files.with_run_date(
        read_documents(spark, raw_files.require_sources(spark, root, run_date)).rows,
        run_date,
    )

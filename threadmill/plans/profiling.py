"""Plans that profile and audit raw exports and snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadmill.ingest.parsing import parse_valid_rows
from threadmill.plans import PREVIOUS_RUN_DATE, RUN_DATE
from threadmill.profiling import audits, raw, roundtrip, tables
from threadmill.sources.line_archive import filter_by_manifest
from threadmill.sources.lines import open_lines, open_lines_by_source
from threadmill.sources.manifest import FORUM_MANIFEST, FORUM_TABLES
from threadmill.sources.tables import read_tables, required_columns
from threadmill.sources.workspace import generate_temp_path


def raw_dump_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    free_layout: bool = False,
) -> DataFrame:
    """Profile every attribute of a run date's raw files, without a schema."""
    return raw.profile_attributes(
        open_lines(spark, data_dir, run_date, free_layout=free_layout)
    )


def preview_dump_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    free_layout: bool = False,
) -> DataFrame:
    """Show the first two records of each raw file, attribute by attribute."""
    return raw.preview_rows(
        open_lines(spark, data_dir, run_date, free_layout=free_layout)
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every table."""
    return tables.count_table_rows(read_tables(spark, data_dir))


def summary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for every integer and string column."""
    return tables.build_summary_profile(read_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column and flag those in required columns."""
    snapshot = read_tables(spark, data_dir)
    return tables.null_profile(
        snapshot, {name: required_columns(spark, data_dir, name) for name in snapshot}
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column."""
    return tables.build_distinct_profile(read_tables(spark, data_dir))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent post and user IDs in votes, comments and post history."""
    events = read_tables(spark, data_dir, "votes", "comments", "post_history")
    return tables.find_frequent_values(events, ["post_id", "user_id"])


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate IDs in each table."""
    snapshot = read_tables(spark, data_dir)
    return audits.find_duplicate_ids(
        {name: rows for name, rows in snapshot.items() if "id" in rows.columns}
    )


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dangling foreign key references to posts and users."""
    return audits.count_dangling_references(read_tables(spark, data_dir, *FORUM_TABLES))


def post_counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose stored counters differ from the recomputed values."""
    return audits.find_stale_post_counters(
        **read_tables(spark, data_dir, "posts", "comments", "votes")
    )


def roundtrip_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = PREVIOUS_RUN_DATE,
    store: str = "",
) -> DataFrame:
    """Check that a Parquet round trip preserves the schema and column summaries of the source XML."""
    lines = open_lines_by_source(spark, data_dir, run_date)
    parsed = {
        spec.table_name: parse_valid_rows(filter_by_manifest(lines, [spec]), spec)
        for spec in FORUM_MANIFEST
    }
    return roundtrip.write_and_compare(
        spark, parsed, store or generate_temp_path(spark, "lake"), run_date
    )

"""Plans that ingest or validate raw exports. File-based plans first restore their files from the line archive."""

from __future__ import annotations

from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, raise_error
from pyspark.sql.types import IntegerType, StringType

from threadmill.ingest import curation, inference, recovery, snapshot, validation
from threadmill.ingest.onboarding import onboard_export
from threadmill.ingest.table import IngestOptions, ingest_table, read_ingested
from threadmill.operators.frames import union_all, union_labelled
from threadmill.plans import DOCUMENTS_RUN_DATE, PREVIOUS_RUN_DATE, RUN_DATE
from threadmill.profiling.tables import count_table_rows
from threadmill.reports import publishing
from threadmill.sources import layout
from threadmill.sources.line_archive import (
    read_archive,
    read_document_archive,
    restore_documents,
    restore_file,
    restore_lake,
    get_run_dates,
)
from threadmill.sources.lines import open_lines
from threadmill.sources.manifest import (
    FORUM_MANIFEST,
    FORUM_TABLES,
    Manifest,
    TableSpec,
    load_manifest,
    save_manifest,
)
from threadmill.sources.tables import read_tables, create_small_dataframe
from threadmill.sources.workspace import generate_temp_path

# Load a file's valid lines even if it is truncated. Only the backfill rejects truncated files.
_ALLOW_INCOMPLETE_OPTIONS = IngestOptions(require_complete=False)

_SIMULATED_FAILURE_MESSAGE = "the restart drill stops this write on purpose"

_TAG_CASTS = {
    "_Count": IntegerType(),
    "_ExcerptPostId": StringType(),
    "_Id": StringType(),
    "_TagName": StringType(),
    "_WikiPostId": StringType(),
}


def _restore(
    spark: SparkSession, data_dir: str, manifest: Manifest, run_date: date, store: str
) -> str:
    return restore_lake(
        read_archive(spark, data_dir, run_date),
        manifest,
        [run_date],
        store,
        keep_order=False,
    )


def _ingest(
    spark: SparkSession, data_dir: str, table_name: str, run_date: date, store: str
) -> DataFrame:
    spec = FORUM_TABLES[table_name]
    root = restore_file(
        read_archive(spark, data_dir), spec.source_name, run_date, store
    )
    ingest_table(spark, spec, root, run_date, _ALLOW_INCOMPLETE_OPTIONS)
    return read_ingested(spark, spec, root, run_date)


def ingest_badges(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Convert the XML export of badge awards into a typed table."""
    return _ingest(spark, data_dir, "badges", run_date, store)


def ingest_comments(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Convert the XML export of comments into a typed table."""
    return _ingest(spark, data_dir, "comments", run_date, store)


def ingest_post_history(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Convert the XML export of revision events into a typed table."""
    return _ingest(spark, data_dir, "post_history", run_date, store)


def ingest_post_links(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Convert the XML export of links between posts into a typed table."""
    return _ingest(spark, data_dir, "post_links", run_date, store)


def ingest_posts(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Convert the XML export of posts into a typed table."""
    return _ingest(spark, data_dir, "posts", run_date, store)


def ingest_tags(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Convert the XML export of the tag dictionary into a typed table."""
    return _ingest(spark, data_dir, "tags", run_date, store)


def ingest_users(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Convert the XML export of user accounts into a typed table."""
    return _ingest(spark, data_dir, "users", run_date, store)


def ingest_votes(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Convert the XML export of votes into a typed table."""
    return _ingest(spark, data_dir, "votes", run_date, store)


def ingest_snapshot(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Ingest all files for a run date using a JSON manifest, and count rows and invalid lines per table."""
    root = _restore(spark, data_dir, FORUM_MANIFEST, run_date, store)
    manifest_file = f"{root}/manifest.json"
    save_manifest(spark, FORUM_MANIFEST, manifest_file)
    results = snapshot.ingest_snapshot(
        spark, root, run_date, manifest_file, _ALLOW_INCOMPLETE_OPTIONS
    )
    counts = [
        (result.table_name, result.row_count, result.bad_lines) for result in results
    ]
    return create_small_dataframe(
        spark, counts, "table_name string, row_count bigint, bad_lines bigint"
    )


def restart_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    stop_at: str = "posts",
    store: str = "",
) -> DataFrame:
    """Simulate a failure while ingesting one table, resume, and report which attempt loaded each table."""

    def inject_task_failure(spec: TableSpec, rows: DataFrame) -> DataFrame:
        failing = (
            spark.range(1, numPartitions=1)
            .filter(raise_error(_SIMULATED_FAILURE_MESSAGE).isNull())
            .select()
        )
        return union_all([rows, failing]) if spec.table_name == stop_at else rows

    root = _restore(spark, data_dir, FORUM_MANIFEST, run_date, store)
    try:
        snapshot.resume_snapshot(
            spark,
            root,
            run_date,
            options=_ALLOW_INCOMPLETE_OPTIONS,
            check=inject_task_failure,
        )
    except (PySparkException, Py4JJavaError) as error:
        if _SIMULATED_FAILURE_MESSAGE not in str(error):
            raise
    return union_all(
        read_ingested(spark, FORUM_TABLES[result.table_name], root, run_date).agg(
            lit(result.table_name).alias("table_name"),
            lit(result.attempt).alias("attempt"),
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
        )
        for result in snapshot.resume_snapshot(
            spark, root, run_date, options=_ALLOW_INCOMPLETE_OPTIONS
        )
    )


def backfill_snapshots(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Ingest every run date; a missing or truncated file fails its table and cancels that date's remaining tables."""
    lines = read_archive(spark, data_dir)
    outcomes = snapshot.backfill(
        spark, restore_lake(lines, FORUM_MANIFEST, get_run_dates(lines), store)
    )
    return create_small_dataframe(
        spark,
        outcomes,
        "run_date date, table_name string, status string, row_count bigint",
    )


def validate_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every line of every raw file and flag truncated files."""
    return validation.audit_lines(open_lines(spark, data_dir))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Quarantine every line that cannot be loaded, along with the rejection reason."""
    return validation.quarantine_invalid_lines(
        open_lines(spark, data_dir), store or generate_temp_path(spark, "quarantine")
    )


def schema_drift(
    spark: SparkSession, data_dir: str, *, free_layout: bool = False
) -> DataFrame:
    """Detect schema drift between the raw files and the manifest."""
    return validation.detect_schema_drift(
        open_lines(spark, data_dir, free_layout=free_layout)
    )


def infer_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    free_layout: bool = False,
    store: str = "",
) -> DataFrame:
    """Infer the fields and types of a run date's files and save them as a draft manifest."""
    inferred = inference.infer_fields(
        open_lines(spark, data_dir, run_date, free_layout=free_layout)
    )
    fields = create_small_dataframe(spark, inferred.collect(), inferred.schema.toDDL())
    manifest_file = layout.inferred_manifest(
        store or generate_temp_path(spark, "draft"), run_date
    )
    save_manifest(spark, inference.draft_manifest(fields), manifest_file)
    load_manifest(spark, manifest_file)
    return fields


def retype_inferred_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = PREVIOUS_RUN_DATE,
    store: str = "",
) -> DataFrame:
    """Load the tag dictionary without a manifest, cast its fields and save it."""
    spec = FORUM_TABLES["tags"]
    root = restore_file(
        read_archive(spark, data_dir), spec.source_name, run_date, store
    )
    raw_file = layout.raw_file(root, run_date, spec.source_name)
    return inference.retype_file(
        spark, raw_file, f"{root}/parquet/Tags.parquet", _TAG_CASTS, keep_others=False
    )


def dump_to_top_tags_by_year(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Ingest raw XML into a Parquet snapshot and count yearly usage of the top five tags."""
    root = _restore(spark, data_dir, publishing.TAG_REPORT_SOURCES, run_date, store)
    return publishing.ingest_and_count_top_tags(
        spark, root, run_date, _ALLOW_INCOMPLETE_OPTIONS
    )


def onboard_unknown_export(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DOCUMENTS_RUN_DATE,
    store: str = "",
) -> DataFrame:
    """Build a snapshot and its reports from documents of any layout without a manifest, and profile every column."""
    return onboard_export(
        spark,
        restore_documents(read_document_archive(spark, data_dir), run_date, store),
        run_date,
    )


def recover_split_rows(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Recover rows from malformed lines that were only split or concatenated, and report each row's source."""
    archives = {
        "dump_lines": read_archive(spark, data_dir).withColumn("document", lit("")),
        "loose_lines": read_document_archive(spark, data_dir),
    }
    lines = union_labelled(archives, "origin")
    return recovery.load_with_recovered_rows(
        lines, store or generate_temp_path(spark, "recovered")
    )


def curate_snapshot(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Write a snapshot copy without duplicates, orphaned rows or dangling references, and reconcile row counts."""
    root = store or generate_temp_path(spark, "curated")
    curated_dir = layout.snapshot_folder(root, run_date)
    if curated_dir == data_dir.rstrip("/"):
        raise FileExistsError(
            f"{curated_dir} is the input; the curated copy needs a lake of its own"
        )
    results = curation.curate(
        spark, read_tables(spark, data_dir, *FORUM_TABLES), root, run_date
    )
    output_counts = dict(count_table_rows(read_tables(spark, curated_dir)).collect())
    return create_small_dataframe(
        spark,
        [
            (*result[:-1], output_counts[result.table_name], result.cleared_references)
            for result in results
        ],
        "table_name string, input_rows bigint, repeated bigint, orphaned bigint, kept bigint, "
        "cleared_references bigint",
    )

"""The line archive: raw exports stored in a single Parquet table with one row per line of XML.

Audits query it directly. Ingestion reads files, so :func:`restore_lake` converts the archive back to raw files.
A second archive stores exports whose sources are directories of arbitrarily formatted documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from threadmill.sources import filesystem, layout, workspace
from threadmill.sources.manifest import Manifest
from threadmill.sources.tables import read_or_empty

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("run_date", DateType()),
        StructField("source_name", StringType()),
        StructField("line", StringType()),
    ]
)


def archive_path(data_dir: str) -> str:
    """Return the path of the line archive in a data directory."""
    return f"{data_dir}/dump_lines.parquet"


def read_archive(spark: SparkSession, data_dir: str, *run_dates: date) -> DataFrame:
    """Read archived lines for the given run dates (all by default). ``line_id`` orders the lines within a file."""
    lines = spark.read.schema(LINE_SCHEMA).parquet(archive_path(data_dir))
    return lines.filter(col("run_date").isin(*run_dates)) if run_dates else lines


def read_document_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived document lines with their ``document`` name. Return an empty DataFrame if the archive is missing."""
    return read_or_empty(
        spark,
        f"{data_dir}/loose_lines.parquet",
        f"{LINE_SCHEMA.toDDL()}, document string",
    )


def filter_by_manifest(lines: DataFrame, manifest: Manifest) -> DataFrame:
    """Filter lines to the sources listed in the manifest."""
    return lines.filter(
        col("source_name").isin([spec.source_name for spec in manifest])
    )


def get_run_dates(lines: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    return sorted(row.run_date for row in lines.select("run_date").distinct().collect())


def _resolve_lake_root(spark: SparkSession, root: str) -> str:
    if root and filesystem.exists(spark, layout.raw_root(root)):
        raise FileExistsError(
            f"{root} has raw files already, and they are never overwritten"
        )
    return root or workspace.generate_temp_path(spark, "lake")


def restore_file(
    lines: DataFrame, source_name: str, run_date: date, root: str = ""
) -> str:
    """Restore one archived raw file to a new lake (in the shared directory by default) and return the lake root.

    The file is written as a directory of part files, with lines in their stored order.
    """
    root = _resolve_lake_root(lines.sparkSession, root)
    file_lines = lines.filter(
        (col("run_date") == run_date) & (col("source_name") == source_name)
    )
    file_lines.select("line").write.text(layout.raw_file(root, run_date, source_name))
    return root


def restore_lake(
    lines: DataFrame,
    manifest: Manifest,
    run_dates: Iterable[date] = (),
    root: str = "",
    *,
    keep_order: bool = True,
) -> str:
    """Restore archived lines as raw files in a new lake (in the shared directory by default) and return its root.

    Each file is written as a directory of part files. Every manifest source gets a directory for each
    run date in ``lines`` or ``run_dates``, left empty if it has no lines. Line order only matters for
    the truncation check; pass ``keep_order=False`` to skip the sort when that check is not needed.
    """
    spark = lines.sparkSession
    root = _resolve_lake_root(spark, root)
    staging_path = f"{root}/_restore"

    lines = filter_by_manifest(lines, manifest)
    if keep_order:
        lines = lines.orderBy("run_date", "source_name", "line_id")
    lines.select("run_date", "source_name", "line").write.partitionBy(
        "run_date", "source_name"
    ).text(staging_path)

    partitions = [
        name
        for name in filesystem.list_names(spark, staging_path)
        if name.startswith("run_date=")
    ]
    for run_date in {
        date.fromisoformat(name.removeprefix("run_date=")) for name in partitions
    }.union(run_dates):
        for spec in manifest:
            partition_path = (
                f"{staging_path}/run_date={run_date}/source_name={spec.source_name}"
            )
            raw_path = layout.raw_file(root, run_date, spec.source_name)
            if filesystem.exists(spark, partition_path):
                filesystem.move(spark, partition_path, raw_path)
            else:
                filesystem.make_folder(spark, raw_path)
    return root


def restore_documents(lines: DataFrame, run_date: date, root: str = "") -> str:
    """Restore a run date's archived documents to a new lake and return its root.

    Each document becomes one file in its own subdirectory of the source, so it is written by a single task.
    """
    spark = lines.sparkSession
    root = _resolve_lake_root(spark, root)
    staging_path = f"{root}/_restore"
    partition_cols = ["source_name", "document"]
    run_lines = lines.filter(col("run_date") == run_date)
    sorted_lines = run_lines.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_id"
    )
    sorted_lines.select(*partition_cols, "line").write.partitionBy(
        *partition_cols
    ).text(staging_path)
    for name in filesystem.list_names(spark, staging_path):
        if name.startswith("source_name="):
            source_name = unquote(name.removeprefix("source_name="))
            filesystem.move(
                spark,
                f"{staging_path}/{name}",
                layout.raw_file(root, run_date, source_name),
            )
    return root

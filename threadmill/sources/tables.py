"""Reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.session import run_concurrent_actions
from threadmill.sources import filesystem, layout, snapshots
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.replacing import replace_table

# Tables keyed by name.
Tables = Mapping[str, DataFrame]

# Spark writes the _SUCCESS marker on commit; the _temporary folder exists until then.
_WRITE_COMMITTED = "_SUCCESS"
_WRITE_IN_PROGRESS = "_temporary"

_SHARED_PREFIX = "forum_"


def find_table(spark: SparkSession, folder: str, table_name: str) -> str | None:
    """Return the path of a committed table, such as ``posts``, or ``None`` if there is none.

    ``folder`` is a snapshot (``posts.parquet``), or a folder shared with other data, where the forum
    tables are prefixed (``forum_posts.parquet``). A table published by this library needs a commit
    record; one written to a snapshot by another Spark job needs a ``_SUCCESS`` marker.
    """
    shared_path = f"{folder}/{_SHARED_PREFIX}{table_name}.parquet"
    snapshot_path = f"{folder}/{table_name}.parquet"
    if filesystem.has_content(spark, shared_path) and not filesystem.exists(
        spark, f"{shared_path}/{_WRITE_IN_PROGRESS}"
    ):
        return shared_path
    if table_name in snapshots.list_staged_tables(spark, folder):
        return (
            snapshot_path
            if snapshots.read_commit_record(spark, snapshot_path)
            else None
        )
    marker_path = (
        f"{snapshot_path}/{_WRITE_COMMITTED}"
        if filesystem.is_folder(spark, snapshot_path)
        else snapshot_path
    )
    return snapshot_path if filesystem.exists(spark, marker_path) else None


def table_path(spark: SparkSession, folder: str, table_name: str) -> str:
    """Like :func:`find_table`, but raise if the table is missing or uncommitted, since a partial write lacks rows."""
    if path := find_table(spark, folder, table_name):
        return path
    raise FileNotFoundError(f"{folder} has no finished table {table_name}")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one to avoid a schema inference job."""
    path = table_path(spark, folder, table_name)
    schema = _declared_schema(spark, path, table_name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_tables(
    spark: SparkSession, folder: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the given tables, keyed by name. Defaults to all forum tables and ingested tables in the folder."""
    if not table_names:
        existing_names = [
            name for name in FORUM_TABLES if find_table(spark, folder, name)
        ]
        table_names = (
            *existing_names,
            *snapshots.list_staged_tables(spark, folder),
        ) or tuple(FORUM_TABLES)
    return {
        name: read_table(spark, folder, name) for name in dict.fromkeys(table_names)
    }


def required_columns(spark: SparkSession, folder: str, table_name: str) -> list[str]:
    """Return a table's non-nullable columns, from the manifest it was loaded with or else the built-in one."""
    schema = snapshots.read_schema(spark, table_path(spark, folder, table_name)) or []
    non_nullable = [field.name for field in schema if not field.nullable]
    return non_nullable or (
        FORUM_TABLES[table_name].required_columns if table_name in FORUM_TABLES else []
    )


def _declared_schema(
    spark: SparkSession, path: str, table_name: str
) -> StructType | None:
    if (
        path.endswith(f"/{_SHARED_PREFIX}{table_name}.parquet")
        and table_name in FORUM_TABLES
    ):
        return FORUM_TABLES[table_name].table_schema
    return snapshots.read_schema(spark, path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if its path does not exist yet."""
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, backing up any existing one, and return it read back from storage."""
    replace_table(df, path, partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_snapshot(
    spark: SparkSession, tables: Tables, root: str, run_date: date
) -> None:
    """Write already typed tables as the snapshot for a run date."""

    def stage_and_publish(name: str) -> None:
        metrics = staging.write(
            tables[name], layout.snapshot_table(root, run_date, name)
        )
        staging.publish(
            snapshots.CommitRecord(name, metrics["rows"]), tables[name].schema
        )

    with snapshots.StagingArea(spark, root, run_date) as staging:
        run_concurrent_actions(spark, stage_and_publish, tables)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of Python values, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

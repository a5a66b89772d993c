"""Non-destructive overwrites using staging and backup directories.

New data is written to a hidden staging directory next to the target. Only after the write completes is the
existing output moved to the sibling ``_replaced`` directory, where it is retained until its owner expires it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from threadmill.sources import filesystem, layout

# Name prefixes of the entries Spark writes to a table directory, other than partition directories.
_TABLE_FILE_PREFIXES = ("part-", "_", ".")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a Parquet table. The path must be unused or contain a table, which ``df`` may read from."""
    spark = df.sparkSession
    writer = df.write.partitionBy(*partition_by)
    existing_names = filesystem.list_names(spark, path)
    if unexpected_names := [
        name
        for name in existing_names
        if not name.startswith(_TABLE_FILE_PREFIXES) and "=" not in name
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, so it is no table that could be replaced"
        )
    if not existing_names:
        writer.mode("append").parquet(path)
        return
    with staged_beside(spark, path) as staging_path:
        writer.parquet(staging_path)
        publish_with_backup(spark, staging_path, path)


@contextmanager
def staged_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique staging path on the same file system as ``path``, and delete anything left there on exit."""
    staging_path = layout.staging_folder(_split_path(path)[0], uuid.uuid4().hex)
    try:
        yield staging_path
    finally:
        filesystem.remove(spark, staging_path)


def publish_with_backup(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move staged output to ``path``, backing up any existing output first."""
    if filesystem.exists(spark, path):
        parent, name = _split_path(path)
        filesystem.move(
            spark, path, f"{layout.backup_folder(parent, uuid.uuid4().hex)}/{name}"
        )
    filesystem.move(spark, staging_path, path)


def _split_path(path: str) -> tuple[str, str]:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return parent if separator else ".", name

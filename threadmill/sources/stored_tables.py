"""Mutable tables stored as plain Parquet folders.

An update never modifies the files that hold the current state. It writes a new folder and then adds
a commit marker, so readers see the last committed state even if a job fails partway. Concurrent
writers are not supported. Nothing is deleted automatically; between runs, any folder not in a
table's ``current_folders()`` is safe to delete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadmill.operators.ranking import latest_per_key
from threadmill.sources import filesystem
from threadmill.sources.replacing import replace_table
from threadmill.sources.tables import create_small_dataframe

_COMMIT_MARKER = "_COMMITTED"


def _commit(df: DataFrame, folder: str) -> None:
    replace_table(df, folder)
    filesystem.write_text(df.sparkSession, f"{folder}/{_COMMIT_MARKER}", "")


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, f"{folder}/{_COMMIT_MARKER}")


def _list_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    return [
        name.removeprefix(prefix)
        for name in filesystem.list_names(spark, folder)
        if name.startswith(prefix)
    ]


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_small_dataframe(spark, [], schema)
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table that is rewritten once per run date, as ``<path>/as-of-<run_date>``."""

    spark: SparkSession
    path: str
    schema: str

    def versions(self) -> list[date]:
        """Return the run dates that have a committed version, oldest first."""
        dates = [
            date.fromisoformat(suffix)
            for suffix in _list_suffixes(self.spark, self.path, "as-of-")
        ]
        return [
            run_date
            for run_date in dates
            if _is_committed(self.spark, self._folder(run_date))
        ]

    def current_folders(self) -> list[str]:
        """Return the folder of the latest committed version, if there is one."""
        return [self._folder(run_date) for run_date in self.versions()[-1:]]

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return _read_folders(self.spark, self.current_folders(), self.schema)

    def commit(self, df: DataFrame, run_date: date) -> None:
        """Write and commit the version for a run date."""
        _commit(df, self._folder(run_date))

    def _folder(self, run_date: date) -> str:
        return f"{self.path}/as-of-{run_date}"


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table updated by a stream, stored as ``<path>/batches-<first>-<last>``.

    Each batch writes only its changed rows, and readers take the latest row per key, ordered by
    ``precedence`` and then batch ID. Every ``fan_in`` batches are compacted into one folder, every
    ``fan_in`` of those again, and so on. After n batches a reader opens about log(n) * ``fan_in``
    folders, and no row has been rewritten more than log(n) times.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    fan_in: int = 16

    def read(
        self,
        *,
        before_batch: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of ``before_batch``.

        Both filters apply before batches are merged. ``matching`` is semi-joined on a subset of the key columns.
        ``where`` is pushed down to skip files and pages; if it matches a row, it must match all later versions.
        """
        changes = self._changes(self._spans(before_batch))
        if where is not None:
            changes = changes.filter(where)
        if matching is not None:
            changes = changes.join(matching, matching.columns, "left_semi").select(
                *changes.columns
            )
        return self._latest(changes).filter(~col("deleted")).drop("batch_id", "deleted")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one row per changed key. A row whose optional ``deleted`` column is true deletes its key.

        This is idempotent: a batch replayed after a failure replaces its own folder.
        """
        self._merge_before(batch_id)
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", lit(False))
        batch_changes = changes.withColumn("batch_id", lit(batch_id).cast("bigint"))
        self._store(batch_changes, range(batch_id, batch_id + 1))

    def current_folders(self) -> list[str]:
        """Return the folders that make up the current state."""
        return [self._folder(batch_range) for batch_range in self._spans()]

    def _merge_before(self, batch_id: int) -> None:
        num_batches = 1
        while batch_id and batch_id % (num_batches * self.fan_in) == 0:
            num_batches *= self.fan_in
        compaction_range = range(batch_id - num_batches, batch_id)
        input_ranges = (
            [r for r in self._spans(batch_id) if r.start in compaction_range]
            if num_batches > 1
            else []
        )
        if len(input_ranges) > 1:
            self._store(self._latest(self._changes(input_ranges)), compaction_range)

    def _store(self, df: DataFrame, batch_range: range) -> None:
        _commit(
            df.sortWithinPartitions(*self.precedence or self.keys),
            self._folder(batch_range),
        )

    def _spans(self, before_batch: int | None = None) -> list[range]:
        """Return the fewest committed batch ranges that cover all batches before ``before_batch``."""
        bounds = (
            suffix.split("-")
            for suffix in _list_suffixes(self.spark, self.path, "batches-")
        )
        stored_ranges = [range(int(first), int(last) + 1) for first, last in bounds]
        selected_ranges, next_batch_id = [], 0
        for batch_range in sorted(stored_ranges, key=lambda r: (r.start, -r.stop)):
            eligible = batch_range.start >= next_batch_id and (
                before_batch is None or batch_range.stop <= before_batch
            )
            if eligible and _is_committed(self.spark, self._folder(batch_range)):
                selected_ranges.append(batch_range)
                next_batch_id = batch_range.stop
        return selected_ranges

    def _changes(self, batch_ranges: Sequence[range]) -> DataFrame:
        folders = [self._folder(batch_range) for batch_range in batch_ranges]
        return _read_folders(
            self.spark, folders, f"{self.schema}, deleted boolean, batch_id bigint"
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.keys, [*self.precedence, "batch_id"])

    def _folder(self, batch_range: range) -> str:
        return f"{self.path}/batches-{batch_range[0]}-{batch_range[-1]}"

"""Build a curated copy of a snapshot with no duplicate ids, orphaned rows or dangling foreign keys.

Ingestion preserves these issues, the audits report them, and this module resolves them. Duplicate ids
and dangling references are detected from the key columns alone. Full rows are then joined only to those
key lists, which Spark broadcasts if they are small, and only rows with duplicate ids are compared.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)
from pyspark.sql.types import StringType

from threadmill.functions.posts import is_answer, is_question
from threadmill.operators.frames import observe_metrics
from threadmill.operators.skew import hot_keys_of, lookup_join
from threadmill.profiling.audits import FORUM_FOREIGN_KEYS, ForeignKey
from threadmill.session import run_concurrent_actions
from threadmill.sources import layout
from threadmill.sources.snapshots import CommitRecord, StagingArea
from threadmill.sources.tables import Tables
from threadmill.sources.workspace import materialize, materialize_and_measure

REPEATED, ORPHANED = "repeated", "orphaned"

# Rows are removed if one of these foreign keys is null or dangling. Other dangling references are set to null.
_REQUIRED_COLUMNS = {
    "comments": ("post_id",),
    "votes": ("post_id",),
    "post_history": ("post_id",),
    "post_links": ("post_id", "related_post_id"),
    "badges": ("user_id",),
}


class CurationStats(NamedTuple):
    """Counts of input rows, removed rows and cleared references for one table."""

    table_name: str
    input_rows: int
    repeated: int
    orphaned: int
    cleared_references: int


def curate(
    spark: SparkSession, tables: Tables, root: str, run_date: date
) -> list[CurationStats]:
    """Write the curated tables under ``root`` as the snapshot for ``run_date``, overwriting any existing one.

    Rows are deduplicated by id, keeping the first when ordered by all columns. An answer is orphaned if
    its parent is not a question. Removed rows are written to ``removed/<run_date>/`` with their ``reason``.
    Curation is idempotent.
    """
    flagged = dict(
        zip(
            tables,
            run_concurrent_actions(
                spark, lambda name: _FlaggedTable(name, tables[name]), tables
            ),
        )
    )
    posts = flagged["posts"]
    posts.look_up("parent_id", posts.kept().filter(is_question()), "has_no_question")
    posts.remove(is_answer() & (isnull("parent_id") | col("has_no_question")))
    targets = {
        name: materialize(flagged[name].kept().select("id"))
        for name in ("posts", "users")
    }

    with StagingArea(spark, root, run_date) as staging:
        staged = run_concurrent_actions(
            spark, lambda name: _stage_table(staging, flagged[name], targets), tables
        )
        for stats, commit_record in staged:
            removed_path = layout.removed_rows_table(root, run_date, stats.table_name)
            staging.publish(
                commit_record, tables[stats.table_name].schema, removed_path
            )
    return [stats for stats, _ in staged]


class _FlaggedTable:
    """A table with a ``reason`` column that holds each row's removal reason, or null if the row is retained."""

    def __init__(self, name: str, rows: DataFrame) -> None:
        self.name, self.columns = name, rows.columns
        self.keys: list[ForeignKey] = [
            key
            for key in FORUM_FOREIGN_KEYS
            if key.table_name == name and key.column_name in rows.columns
        ]
        join_keys = ["id", *(key.column_name for key in self.keys)]
        self.input_rows, *hot_keys = rows.agg(
            count("*"), *map(hot_keys_of, join_keys)
        ).first()
        self._input = rows
        self._hot = dict(zip(join_keys, hot_keys))
        self.rows = _flag_duplicates(rows, self._hot["id"])

    def kept(self) -> DataFrame:
        return self.rows.filter("reason is null")

    def remove(self, is_orphan: Column) -> None:
        self.rows = self.rows.withColumn(
            "reason", coalesce("reason", when(is_orphan, ORPHANED))
        )

    def look_up(self, column: str, target: DataFrame, flag: str) -> None:
        """Add a ``flag`` column that is true where ``column`` is non-null and matches no id in ``target``."""
        is_string = self._input.schema[column].dataType == StringType()
        target_ids = target.select(
            (col("id").cast("string") if is_string else col("id")).alias(column)
        )
        dangling = materialize(
            self._input.select(column)
            .dropna()
            .distinct()
            .join(target_ids, column, "left_anti")
        )
        flagged = lookup_join(
            self.rows,
            dangling.withColumn(flag, lit(True)),
            column,
            "left",
            self._hot[column],
        )
        self.rows = flagged.fillna({flag: False})


def _flag_duplicates(rows: DataFrame, hot_ids: Sequence[Any]) -> DataFrame:
    duplicate_ids = (
        rows.groupBy("id")
        .agg((count("id") > 1).alias("repeats"))
        .filter("repeats")
        .select("id")
    )
    duplicate_ids, metrics = materialize_and_measure(duplicate_ids, ids=count("*"))
    null_reason = lit(None).cast("string").alias("reason")
    if not metrics["ids"]:
        return rows.select("*", null_reason)

    # Collapse identical rows to a count before the shuffle and expand them after it, so many copies shuffle as one row.
    duplicate_rows = lookup_join(rows, duplicate_ids, "id", "left_semi", hot_ids)
    versions = duplicate_rows.groupBy(*rows.columns).agg(count("*").alias("n"))
    versions = versions.withColumn(
        "version", row_number().over(Window.partitionBy("id").orderBy(*rows.columns))
    )
    versions = materialize(versions)
    removed_rows = _replicate_rows(
        versions, col("n") - (col("version") == 1).cast("long")
    )
    return (
        lookup_join(rows, duplicate_ids, "id", "left_anti", hot_ids)
        .select(*rows.columns, null_reason)
        .union(versions.filter("version = 1").select(*rows.columns, null_reason))
        .union(removed_rows.select(*rows.columns, lit(REPEATED)))
    )


def _replicate_rows(
    rows: DataFrame, copies: Column, batch_size: int = 100_000
) -> DataFrame:
    """Replicate each row ``copies`` times, splitting large counts into batches spread across tasks."""
    batches = rows.filter(copies > 0).withColumn(
        "first", explode(sequence(lit(1), copies, lit(batch_size)))
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_numbers = sequence("first", least(copies, col("first") + batch_size - 1))
    return batches.repartition(num_partitions, "id", "first").withColumn(
        "copy", explode(copy_numbers)
    )


def _stage_table(
    staging: StagingArea, table: _FlaggedTable, targets: Mapping[str, DataFrame]
) -> tuple[CurationStats, CommitRecord]:
    dangling_flags = {
        key.column_name: col(f"{key.column_name}_dangles") for key in table.keys
    }
    for key in table.keys:
        table.look_up(
            key.column_name, targets[key.target], f"{key.column_name}_dangles"
        )
    required_columns = [
        column
        for column in dangling_flags
        if column in _REQUIRED_COLUMNS.get(table.name, ())
    ]
    table.remove(
        reduce(
            or_,
            (isnull(column) | dangling_flags[column] for column in required_columns),
            lit(False),
        )
    )

    cleared_count = sum(
        (count_if(flag) for flag in dangling_flags.values()), count(lit(None))
    )
    valid_rows, metrics = observe_metrics(table.kept(), cleared=cleared_count)
    valid_rows = valid_rows.withColumns(
        {name: when(~flag, col(name)) for name, flag in dangling_flags.items()}
    )
    path = layout.snapshot_table(staging.root, staging.run_date, table.name)
    written = staging.write(valid_rows.select(*table.columns), path)
    removed = staging.write(
        table.rows.filter("reason is not null").select(*table.columns, "reason"),
        layout.removed_rows_table(staging.root, staging.run_date, table.name),
        **{
            reason: count_if(col("reason") == reason) for reason in (REPEATED, ORPHANED)
        },
    )
    stats = CurationStats(
        table.name,
        table.input_rows,
        removed[REPEATED],
        removed[ORPHANED],
        metrics.get["cleared"],
    )
    return stats, CommitRecord(table.name, written["rows"])

"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, explode, lit


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_labelled(
    frames: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as the first column."""
    return union_all(
        frame.select(lit(key).alias(label_column), "*") for key, frame in frames.items()
    )


def deduplicate_column_names(names: Iterable[str]) -> tuple[str, ...]:
    """Return unique column names by appending underscores to empty names and case-insensitive duplicates."""
    seen = {""}
    unique_names = []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return tuple(unique_names)


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference. Wrapping
    the expression in a generator prevents the optimizer from doing so.
    """
    return rows.select("*", explode(array(expression)).alias(name))


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame with ``metrics`` attached, and an Observation populated once an action runs on it."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disk for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()

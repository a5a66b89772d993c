"""Exact order statistics of integers, for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

# Buckets span 2**15 values. For durations in seconds, that is about a thousand buckets per year.
_BUCKET_BITS = 15

# Maps a group's size to a 1-based position within the group.
PositionFn = Callable[[Column], Column]


def nearest_rank(numerator: int, denominator: int) -> PositionFn:
    """Return a function computing ``ceiling(n * numerator / denominator)`` without floating-point error."""
    return lambda n: call_function(
        "div", n * numerator + (denominator - 1), lit(denominator)
    )


def compute_order_statistics(
    frequencies: DataFrame, key: str, value: str, positions: Mapping[str, PositionFn]
) -> DataFrame:
    """Return one row per key with the values at the named ``positions`` in sorted order.

    ``frequencies`` has a ``count`` per key and value, as produced by ``groupBy(key, value).count()``.
    Null keys and values are ignored.

    Spark's exact ``percentile`` collects all distinct values of a group in one task. Instead, this
    uses a coarse histogram to find the bucket containing each position and sorts only that bucket.
    The data per task is bounded by the value range, regardless of the row count.
    """
    bucketed = frequencies.dropna(subset=[key, value]).select(
        key, value, "count", shiftright(value, _BUCKET_BITS).alias("bucket")
    )

    key_window = Window.partitionBy(key)
    histogram = (
        bucketed.groupBy(key, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "before", F.sum("size").over(key_window.orderBy("bucket")) - col("size")
        )
        .withColumn("total", F.sum("size").over(key_window))
    )
    offsets = [
        struct(
            lit(name).alias("statistic"),
            (position_fn(col("total")) - col("before")).alias("offset"),
        )
        for name, position_fn in positions.items()
    ]
    target_buckets = histogram.select(
        key, "bucket", "size", inline(array(*offsets))
    ).filter(col("offset").between(1, col("size")))

    cumulative_count = F.sum("count").over(
        Window.partitionBy(key, "bucket", "statistic").orderBy(value)
    )
    return (
        bucketed.join(target_buckets, [key, "bucket"])
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("offset"))
        .groupBy(key)
        .agg(
            *(
                F.min(when(col("statistic") == name, col(value))).alias(name)
                for name in positions
            )
        )
    )


def compute_medians(
    frequencies: DataFrame, key: str, value: str, name: str
) -> DataFrame:
    """Return each key's exact median as ``(key, name)``, averaging the two middle values for even counts."""
    middle_positions = {
        "lower": nearest_rank(1, 2),
        "upper": lambda n: shiftright(n, 1) + 1,
    }
    median = (col("lower") + col("upper")) / 2
    return compute_order_statistics(frequencies, key, value, middle_positions).select(
        key, median.alias(name)
    )

"""Per-group rankings that avoid shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, struct, zeroifnull

from threadmill.sources.workspace import materialize


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in the ``position`` column.

    Spark plans a row number with an upper bound as a group limit on both sides of the shuffle, so
    each input partition shuffles at most ``k`` rows per group. This applies for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(position, row_number).filter(col(position) <= k)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, reducing map-side before the shuffle."""
    newest_first = [desc(name) for name in order_by]
    return top_k_per_group(rows, keys, newest_first, 1, position="_recency").drop(
        "_recency"
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add an inclusive per-group running total for each amount. Keys must be non-null and ``order_by`` must not tie.

    Groups are split into equal-sized range partitions that are summed by separate tasks. Only one
    subtotal row per partition goes through the window that spans the whole group.
    """
    range_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    repartitioned = rows.repartitionByRange(*keys, *order_by)
    with_range_ids = materialize(
        repartitioned.withColumns({"_range": spark_partition_id(), **amounts})
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = with_range_ids.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = struct(
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in amounts
        )
    )
    joined = with_range_ids.join(
        subtotals.select(*keys, "_range", offsets.alias("_before")), [*keys, "_range"]
    )
    running_totals = {
        name: col("_before")[name] + F.sum(name).over(range_window) for name in amounts
    }
    return joined.withColumns(running_totals).drop("_range", "_before")

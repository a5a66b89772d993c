"""Change detection between consecutive rows that is robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, spark_partition_id

from threadmill.operators.skew import find_hot_keys
from threadmill.sources.workspace import materialize


def find_value_changes(
    rows: DataFrame, key: str, order_by: Sequence[str], value: str
) -> DataFrame:
    """Return rows whose non-null ``value`` differs from the previous row's, which is added as ``previous``.

    Rows are sorted by ``order_by`` within each non-null ``key``. Rows that tie on ``order_by`` must be
    exact duplicates. Neither a duplicate nor a key's first row counts as a change.
    """
    hot_keys = find_hot_keys(rows, key)
    is_hot = col(key).isin(hot_keys)
    lagged = rows.filter(~is_hot).withColumn(
        "previous", lag(value).over(Window.partitionBy(key).orderBy(*order_by))
    )
    if hot_keys:
        lagged = lagged.unionByName(
            _lag_by_range_partition(
                rows.filter(is_hot).distinct(), key, order_by, value
            )
        )
    return lagged.filter(col(value) != col("previous"))


def _lag_by_range_partition(
    rows: DataFrame, key: str, order_by: Sequence[str], value: str
) -> DataFrame:
    """Compute the lag within equal-sized range partitions, sending only a key's boundary rows to one task."""
    range_window = Window.partitionBy(key, "stretch").orderBy(*order_by)
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    lagged = materialize(
        rows.repartitionByRange(key, *order_by)
        .withColumn("stretch", spark_partition_id())
        .withColumn("previous", lag(value).over(range_window))
        .withColumn(
            "at_end", col("previous").isNull() | lead(value).over(range_window).isNull()
        )
    )
    cross_partition_lag = lag(value).over(Window.partitionBy(key).orderBy(*order_by))
    boundary_rows = lagged.filter("at_end").withColumn(
        "previous", coalesce("previous", cross_partition_lag)
    )
    return (
        lagged.filter("not at_end").unionByName(boundary_rows).drop("stretch", "at_end")
    )

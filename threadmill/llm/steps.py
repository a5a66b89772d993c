"""Helpers for materializing the text operators' intermediate results and joining them back to documents."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    octet_length,
    struct,
    to_json,
)

from threadmill.llm.columns import row_key
from threadmill.session import session_settings
from threadmill.sources.workspace import materialize_and_measure

# Broadcast size threshold, measured on the rows serialized as JSON.
BROADCAST_BYTES = 16 << 20

# Shuffle files are never read after a step is materialized, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` to shared storage, which survives executor loss, and compute aggregate metrics."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_measure(rows, **metrics)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`materialize_with_metrics`, returning only the DataFrame."""
    return materialize_with_metrics(rows, count=count("*"))[0]


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join. It is broadcast if it fits in :data:`BROADCAST_BYTES`, and shuffled otherwise."""
    materialized_df, metrics = materialize_with_metrics(
        rows, size=F.sum(octet_length(to_json(struct("*"))))
    )
    return (
        broadcast(materialized_df)
        if (metrics["size"] or 0) <= BROADCAST_BYTES
        else materialized_df
    )


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The struct is wrapped in a generator, which blocks predicate pushdown, so it is evaluated only once.
    """
    struct_col = get_unused_column_name(rows, "result")
    struct_df = rows.select("*", explode(array(struct_expr)).alias(struct_col))
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_by_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``results`` on ``row_key``. Other result columns replace document columns of the same name."""
    key_col = get_unused_column_name(docs, "row_key")
    keyed_df = docs.withColumn(key_col, row_key()).drop(
        *results.drop("row_key").columns
    )
    return keyed_df.join(
        results.withColumnRenamed("row_key", key_col), key_col, how
    ).drop(key_col)

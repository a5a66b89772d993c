"""Per-column statistics for any DataFrame, computed in a single scan with one result row per column."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import (
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from threadmill.functions.values import as_text, quote_identifier, literal, parse_value

# 2**14 registers give a standard error of 0.8% at 8 KB per sketch.
SKETCH_PRECISION = 14

# Maps a column's SQL identifier and data type to SQL aggregates keyed by output name.
StatisticsFn = Callable[[str, DataType], Mapping[str, str]]


def column_summaries_agg(schema: StructType, statistics_fn: StatisticsFn) -> Column:
    """Return an aggregate for an array with one struct per column, holding ``column_name`` and its statistics."""

    def build_summary_sql(field: StructField) -> str:
        aggregates = statistics_fn(quote_identifier(field.name), field.dataType)
        aliased_aggregates = ", ".join(
            f"{sql} AS {name}" for name, sql in aggregates.items()
        )
        return f"struct({literal(field.name)} AS column_name, {aliased_aggregates})"

    return expr(f"array({', '.join(map(build_summary_sql, schema))})")


def summarize_columns(rows: DataFrame, statistics_fn: StatisticsFn) -> DataFrame:
    """Return one row per input column, with ``column_name`` and the statistics defined by ``statistics_fn``."""
    return rows.agg(
        column_summaries_agg(rows.schema, statistics_fn).alias("summaries")
    ).select(inline("summaries"))


def description(
    column: str, data_type: DataType, *, numbers_in_text: bool = True
) -> dict[str, str]:
    """Return SQL aggregates for non-null ``count``, ``mean``, sample ``stddev``, and ``min`` and ``max`` as text.

    Mean and standard deviation apply to numeric columns and, with ``numbers_in_text``, to strings
    that parse as decimal numbers.
    """
    numeric_sql = None
    if isinstance(data_type, NumericType):
        numeric_sql = f"double({column})"
    elif numbers_in_text and isinstance(data_type, StringType):
        numeric_sql = parse_value(column, DoubleType())
    return {
        "count": f"count({column})",
        "mean": f"avg({numeric_sql})" if numeric_sql else "double(NULL)",
        "stddev": f"stddev_samp({numeric_sql})" if numeric_sql else "double(NULL)",
        "min": as_text(f"min({column})", data_type),
        "max": as_text(f"max({column})", data_type),
    }


def description_by_type(column: str, data_type: DataType) -> dict[str, str]:
    """Return SQL for the data type, counts, numeric mean/stddev/min/max, and string min/max and total length."""
    numeric_sql = f"double({column if isinstance(data_type, NumericType) else 'NULL'})"
    string_sql = column if isinstance(data_type, StringType) else "string(NULL)"
    return {
        "data_type": literal(data_type.simpleString()),
        "count": f"count({column})",
        **null_count(column, data_type),
        "mean": f"avg({numeric_sql})",
        "stddev": f"stddev_samp({numeric_sql})",
        "min_number": f"min({numeric_sql})",
        "max_number": f"max({numeric_sql})",
        "min_text": f"min({string_sql})",
        "max_text": f"max({string_sql})",
        "total_length": f"sum(length({string_sql}))",
    }


def null_count(column: str, _: DataType) -> dict[str, str]:
    """Return the SQL aggregate for ``null_count``. Empty strings do not count as null."""
    return {"null_count": f"count(*) - count({column})"}


def distinct_estimate(column: str, _: DataType) -> dict[str, str]:
    """Return SQL aggregates for the exact ``non_null_count`` and a ``distinct_estimate`` that shuffles no values."""
    return {
        "non_null_count": f"count({column})",
        "distinct_estimate": f"hll_sketch_estimate({hll_sketch_sql(column)})",
    }


def hll_sketch_sql(value: str) -> str:
    """Return a SQL aggregate that builds a mergeable HyperLogLog sketch of the non-null values."""
    # Hash the values first, because the sketch supports few types and skips empty strings.
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {SKETCH_PRECISION})"

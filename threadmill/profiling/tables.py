"""Profiles of typed tables. Each job takes tables keyed by name and scans each of them once."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline
from pyspark.sql.types import NumericType, StringType

from threadmill.functions.values import quote_identifier, literal_array
from threadmill.operators import summaries
from threadmill.operators.frames import union_labelled
from threadmill.operators.skew import approx_top_k_sql
from threadmill.sources.tables import Tables


def count_table_rows(tables: Tables) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table, including duplicate rows."""
    return union_labelled(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )


def build_summary_profile(tables: Tables) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max for every numeric and string column.

    As in ``DataFrame.describe``, strings compare lexicographically, while mean and stddev cover those
    that parse as numbers: ``10``, ``9`` and ``x`` have mean 9.5, min ``10`` and max ``x``.
    """

    def describe(df: DataFrame) -> DataFrame:
        columns = [
            quote_identifier(f.name)
            for f in df.schema
            if isinstance(f.dataType, (NumericType, StringType))
        ]
        return summaries.summarize_columns(
            df.selectExpr(*columns), summaries.description
        )

    return union_labelled({name: describe(df) for name, df in tables.items()})


def null_profile(
    tables: Tables, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count nulls in every column. ``violated`` flags required columns that contain nulls."""
    null_counts = {
        name: summaries.summarize_columns(df, summaries.null_count).withColumn(
            "required",
            expr(
                f"array_contains({literal_array(required_columns.get(name, []))}, column_name)"
            ),
        )
        for name, df in tables.items()
    }
    return union_labelled(null_counts).withColumn(
        "violated", col("required") & (col("null_count") > 0)
    )


def build_distinct_profile(tables: Tables) -> DataFrame:
    """Compute the exact value count and approximate distinct count for every column."""
    estimates = {
        name: summaries.summarize_columns(df, summaries.distinct_estimate)
        for name, df in tables.items()
    }
    return union_labelled(estimates)


def find_frequent_values(
    tables: Tables, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return the heavy hitters in ``columns`` as ``(table_name, column_name, value, estimated_rows)``.

    Every value that makes up at least ``min_share`` of a column's non-null values is reported, and
    none below half that threshold. The estimation error is under a sixth of ``min_share``. These are
    the keys that will skew a join or aggregation; finding them shuffles only sketches.
    """
    max_items_tracked = math.ceil(20 / min_share)
    cutoff = 0.75 * min_share

    def estimate_top_values(df: DataFrame) -> DataFrame:
        return summaries.summarize_columns(
            df.select(*columns),
            lambda column, _: {
                "filled": f"count({column})",
                "frequent": approx_top_k_sql(
                    column, math.ceil(2 / min_share) + 1, max_items_tracked
                ),
            },
        )

    return (
        union_labelled({name: estimate_top_values(df) for name, df in tables.items()})
        .select(
            "table_name",
            "column_name",
            "filled",
            inline("frequent").alias("value", "estimated_rows"),
        )
        .filter(
            col("value").isNotNull() & (col("estimated_rows") >= cutoff * col("filled"))
        )
        .drop("filled")
    )

"""Round-trip validation that data read from storage matches what was written."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit
from pyspark.sql.types import DataType

from threadmill.functions.values import literal
from threadmill.operators import summaries
from threadmill.operators.frames import union_labelled
from threadmill.session import run_concurrent_actions
from threadmill.sources import layout
from threadmill.sources.replacing import replace_table
from threadmill.sources.tables import Tables, create_small_dataframe

_COLUMN_KEYS = ["table_name", "column_name"]
_STATISTICS = ("count", "mean", "stddev", "min", "max")
_PROFILE_SCHEMA = (
    "table_name string, column_name string, type string, "
    "count bigint, mean double, stddev double, min string, max string"
)
_RELATIVE_TOLERANCE = 1e-9


def write_and_compare(
    spark: SparkSession, source_tables: Tables, root: str, run_date: date
) -> DataFrame:
    """Write the snapshot for a run date, read it back using the file schemas and compare profiles.

    Source statistics are observed during the write, so the source is computed only once. Returns the
    result of :func:`compare_profiles`.
    """

    def write_and_read_back(name: str) -> tuple[list[Row], DataFrame]:
        df = source_tables[name]
        path = layout.snapshot_table(root, run_date, name)
        observation = Observation()
        observed = df.observe(
            observation,
            summaries.column_summaries_agg(df.schema, _build_statistics_sql).alias(
                "columns"
            ),
        )
        replace_table(observed, path)
        return observation.get["columns"], spark.read.parquet(path)

    results = dict(
        zip(
            source_tables,
            run_concurrent_actions(spark, write_and_read_back, source_tables),
        )
    )
    source_stats = [
        (name, *stats)
        for name, (column_stats, _) in results.items()
        for stats in column_stats
    ]
    written_tables = {name: df for name, (_, df) in results.items()}
    return compare_profiles(
        create_small_dataframe(spark, source_stats, _PROFILE_SCHEMA),
        build_typed_profile(written_tables),
    )


def build_typed_profile(tables: Tables) -> DataFrame:
    """Return ``(table_name, column_name, type, count, mean, stddev, min, max)`` for every column, of any type."""
    return union_labelled(
        {
            name: summaries.summarize_columns(df, _build_statistics_sql)
            for name, df in tables.items()
        }
    )


def _build_statistics_sql(column: str, data_type: DataType) -> dict[str, str]:
    stat_exprs = summaries.description(column, data_type, numbers_in_text=False)
    return {"type": literal(data_type.simpleString()), **stat_exprs}


def compare_profiles(
    source_profile: DataFrame, written_profile: DataFrame
) -> DataFrame:
    """Compare the :func:`build_typed_profile` results of source and written tables, column by column.

    ``matches`` is true when type, count, min and max are equal, and mean and stddev agree within a
    tolerance for floating-point summation order. A column present on only one side does not match.
    """

    def add_prefix(profile: DataFrame, side: str) -> DataFrame:
        return profile.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("type", *_STATISTICS)}
        )

    def is_equal(name: str) -> Column:
        return col(f"source_{name}").eqNullSafe(col(f"written_{name}"))

    def is_close(name: str) -> Column:
        scale = greatest(F.abs("source_mean"), F.abs("source_stddev"), lit(1.0))
        within_tolerance = (
            F.abs(col(f"source_{name}") - col(f"written_{name}"))
            <= _RELATIVE_TOLERANCE * scale
        )
        return is_equal(name) | coalesce(within_tolerance, lit(False))

    matches = (
        is_equal("type")
        & is_equal("count")
        & is_equal("min")
        & is_equal("max")
        & is_close("mean")
        & is_close("stddev")
    )
    joined = add_prefix(source_profile, "source").join(
        add_prefix(written_profile, "written"), _COLUMN_KEYS, "full"
    )
    return joined.select(
        *_COLUMN_KEYS,
        col("written_type").alias("data_type"),
        *(f"{side}_{name}" for name in _STATISTICS for side in ("source", "written")),
        matches.alias("matches"),
    )

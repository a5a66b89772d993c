"""Profiling and previews of raw exports, before a schema is defined."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    ltrim,
    stddev_samp,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from threadmill.functions import xml
from threadmill.functions.values import is_integer, parse_value
from threadmill.ingest import parsing
from threadmill.ingest.inference import explode_attributes, with_null_counts
from threadmill.operators.frames import union_all
from threadmill.operators.ranking import top_k_per_group
from threadmill.sources.raw_files import with_block_and_sequence
from threadmill.sources.workspace import materialize

# Number of line ids initially scanned past a source's first line, and the factor by which that range grows.
_INITIAL_SCAN_LINES = 256


def profile_attributes(lines: DataFrame) -> DataFrame:
    """Return ``(source_name, attribute, count, null_count, mean, stddev, min, max)`` over all row lines.

    Mean and stddev cover the values that parse as decimal numbers. Min and max keep their original
    text; they compare numerically if every value of the attribute is an integer, otherwise as strings.
    """
    value = col("value")
    number = col("number")
    integer_sort_key = col("integer")
    attribute_values = explode_attributes(lines).withColumns(
        {
            "number": expr(parse_value("value", DoubleType())),
            "integer": when(expr(is_integer("value")), _numeric_sort_key(value)),
        }
    )
    # Including collect_set makes Spark use hash aggregation; with string min/max alone it would
    # sort every partition first. The set holds true, false or both.
    all_integers = collect_set(integer_sort_key.isNotNull()) == lit([True])

    def build_min_max_expr(agg_func: Callable[[Column], Column]) -> Column:
        return when(
            all_integers, agg_func(struct(integer_sort_key, value))["value"]
        ).otherwise(agg_func(value))

    statistics = {
        "mean": avg(number),
        "stddev": stddev_samp(number),
        "min": build_min_max_expr(F.min),
        "max": build_min_max_expr(F.max),
    }
    profile = attribute_values.groupBy("source_name", "field").agg(
        F.count("*").alias("count"),
        *(statistic.alias(name) for name, statistic in statistics.items()),
    )
    attribute = xml.attribute_name("field").alias("attribute")
    return with_null_counts(profile).select(
        "source_name", attribute, "count", "null_count", *statistics
    )


def _numeric_sort_key(integer_text: Column) -> Column:
    """Build a numeric sort key for integer strings of any length: signed digit count, then digits."""
    digits = ltrim(integer_text, lit("+-0"))
    positive_key = struct(length(digits).alias("size"), digits.alias("digits"))
    complement = translate(digits, "0123456789", "9876543210")
    negative_key = struct((-length(digits)).alias("size"), complement.alias("digits"))
    return when(integer_text.startswith("-"), negative_key).otherwise(positive_key)


def preview_rows(lines: DataFrame, rows_per_source: int = 2) -> DataFrame:
    """Return the first rows of each source, untruncated, as ``(source_name, row_no, attribute, value)``.

    The start of each source is located using only line ids. Only a limited range from that point is
    parsed and sorted, and the range is expanded for sources that yield too few rows.
    """
    indexed_lines = with_block_and_sequence(lines)
    source_col = col("source_name")
    bound_exprs = F.min("sequence").alias("first"), F.max("sequence").alias("last")
    blocks = indexed_lines.groupBy("source_name", "block").agg(*bound_exprs)
    first_blocks = top_k_per_group(blocks, ["source_name"], ["block"], 1)
    pending = first_blocks.select(
        "source_name", xxhash64("block").alias("block"), "first", "last"
    ).collect()

    def get_first_rows(predicate: Column) -> DataFrame:
        parsed_rows = parsing.parse_row_lines(indexed_lines.filter(predicate))
        return top_k_per_group(
            parsed_rows,
            ["source_name"],
            ["line_id"],
            rows_per_source,
            position="row_no",
        )

    previews, scan_size = [get_first_rows(lit(False))], _INITIAL_SCAN_LINES
    while pending:
        fully_scanned = [
            src.source_name for src in pending if src.first + scan_size > src.last
        ]
        scan_filter = source_col.isin(fully_scanned)
        for src in pending:
            in_range = (xxhash64("block") == src.block) & (
                col("sequence") <= min(src.first + scan_size, src.last)
            )
            scan_filter |= (source_col == src.source_name) & in_range
        candidates = materialize(get_first_rows(scan_filter))
        at_row_limit = [
            name
            for name, count in candidates.groupBy("source_name").count().collect()
            if count == rows_per_source
        ]
        previews.append(
            candidates.filter(source_col.isin(fully_scanned + at_row_limit))
        )
        pending, scan_size = [
            src
            for src in pending
            if src.source_name not in fully_scanned + at_row_limit
        ], scan_size * _INITIAL_SCAN_LINES

    attribute_values = union_all(previews).select(
        "source_name", "row_no", explode("attributes").alias("field", "value")
    )
    attribute = xml.attribute_name("field").alias("attribute")
    return attribute_values.filter(col("field") != xml.ROW_MARKER).select(
        "source_name", "row_no", attribute, "value"
    )

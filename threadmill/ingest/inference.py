"""Infer schemas from raw exports to generate a manifest or load a file that has no manifest entry yet."""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    regexp_replace,
    row_number,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from threadmill.functions import xml
from threadmill.functions.values import is_integer, parse_value
from threadmill.ingest import parsing
from threadmill.operators.frames import deduplicate_column_names
from threadmill.sources.documents import read_documents
from threadmill.sources.manifest import WORD_BOUNDARY, Manifest, TableSpec, snake_case
from threadmill.sources.raw_files import read_lines
from threadmill.sources.tables import write_table

# In order of preference. Every bigint also parses as a double; otherwise the first four are mutually exclusive.
_CANDIDATE_TYPES = (
    LongType(),
    DoubleType(),
    BooleanType(),
    TimestampType(),
    StringType(),
)
_TYPES_BY_NAME = {data_type.simpleString(): data_type for data_type in _CANDIDATE_TYPES}


def explode_attributes(lines: DataFrame) -> DataFrame:
    """Return ``(source_name, field, value)`` for every attribute of every row, including the row marker."""
    return parsing.parse_row_lines(lines).select(
        "source_name", explode("attributes").alias("field", "value")
    )


def with_null_counts(field_counts: DataFrame) -> DataFrame:
    """Derive ``null_count`` (rows missing the field) from the per-field ``count`` and drop the marker rows."""
    is_marker = col("field") == xml.ROW_MARKER
    source_row_count = F.max(when(is_marker, col("count"))).over(
        Window.partitionBy("source_name")
    )
    return field_counts.withColumn(
        "null_count", source_row_count - col("count")
    ).filter(~is_marker)


def _matches_type(data_type: DataType) -> str:
    is_parseable = f"{parse_value('value', data_type)} IS NOT NULL"
    # Check the format first: each failed cast incurs an exception, and most values are not integers.
    return (
        f"{is_integer('value')} AND {is_parseable}"
        if data_type == LongType()
        else is_parseable
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer ``(source_name, field, position, data_type, nullable, column_name)`` from all rows, without sampling.

    A field's type is the first of bigint, double, boolean and timestamp that matches all its non-empty
    values, falling back to string. Positions are assigned in field name order.
    """
    branches = " ".join(
        f"WHEN {_matches_type(data_type)} THEN {i}"
        for i, data_type in enumerate(_CANDIDATE_TYPES)
    )
    field_stats = (
        explode_attributes(lines)
        .withColumn("fit", expr(f"CASE WHEN value = '' THEN NULL {branches} END"))
        .groupBy("source_name", "field")
        .agg(
            count("*").alias("count"),
            F.min("fit").alias("narrowest"),
            F.max("fit").alias("widest"),
        )
    )
    can_use_widest = (col("narrowest") == col("widest")) | (
        col("widest") == _CANDIDATE_TYPES.index(DoubleType())
    )
    return with_null_counts(field_stats).select(
        "source_name",
        "field",
        row_number()
        .over(Window.partitionBy("source_name").orderBy("field"))
        .alias("position"),
        when(can_use_widest, get(lit(list(_TYPES_BY_NAME)), "widest"))
        .otherwise("string")
        .alias("data_type"),
        (col("null_count") > 0).alias("nullable"),
        lower(regexp_replace(xml.attribute_name("field"), WORD_BOUNDARY, "_")).alias(
            "column_name"
        ),
    )


def draft_manifest(fields: DataFrame) -> Manifest:
    """Build an ingestion manifest from the output of :func:`infer_fields`, which has one row per field."""
    sorted_fields = sorted(
        fields.collect(), key=lambda row: (row.source_name, row.position)
    )
    fields_by_source = {
        name: list(rows)
        for name, rows in groupby(sorted_fields, key=lambda row: row.source_name)
    }
    table_names = deduplicate_column_names(
        re.sub(r"\W", "_", snake_case(name)) for name in fields_by_source
    )
    return tuple(
        TableSpec(
            source_name,
            table_name,
            StructType(
                [
                    StructField(row.field, _TYPES_BY_NAME[row.data_type], row.nullable)
                    for row in rows
                ]
            ),
            deduplicate_column_names(row.column_name for row in rows),
        )
        for (source_name, rows), table_name in zip(
            fields_by_source.items(), table_names
        )
    )


def infer_raw_schema(lines: DataFrame) -> StructType:
    """Infer the schema of one raw file from its lines, using raw field names such as ``_Id``."""
    manifest = draft_manifest(
        infer_fields(lines.withColumn("source_name", lit("file")))
    )
    return manifest[0].raw_schema if manifest else StructType()


def retype_file(
    spark: SparkSession,
    path: str,
    destination: str,
    casts: Mapping[str, DataType],
    *,
    keep_others: bool = True,
    free_layout: bool = False,
) -> DataFrame:
    """Write a raw file as Parquet using its inferred schema, with ``casts`` overriding selected field types.

    Casts apply to the raw attribute text, so ``007`` cast to a string stays ``007``. A value that
    cannot be cast becomes null and its row is retained. A cast field missing from every row is all null.
    Returns the written table.
    """
    lines = (
        read_documents(spark, {"file": path}).rows
        if free_layout
        else read_lines(spark, path)
    )
    types = {field.name: field.dataType for field in infer_raw_schema(lines)} | dict(
        casts
    )
    selected_fields = sorted(types if keep_others else casts)
    columns = [
        expr(parsing.typed_value(StructField(name, types[name]))).alias(name)
        for name in selected_fields
    ]
    return write_table(parsing.parse_row_lines(lines).select(*columns), destination)

"""Classify the lines of an export and parse the valid ones into typed rows.

Every line is assigned exactly one ``kind``:

* ``frame``: a blank line, an XML declaration or a root tag;
* ``good``: one well-formed ``row`` element whose manifest attributes match their declared types;
* ``misfit``: one well-formed ``row`` element with a type mismatch in a manifest attribute;
* ``malformed``: anything else, such as a truncated row, two rows or an unescaped ``&``.

Missing and unknown attributes never make a line invalid. Nothing in this module triggers a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField

from threadmill.functions import xml
from threadmill.functions.values import (
    quote_identifier,
    literal,
    literal_list,
    parse_value,
)
from threadmill.operators.frames import with_column_evaluated_once
from threadmill.sources.line_archive import filter_by_manifest
from threadmill.sources.manifest import Manifest, TableSpec

ENVELOPE = "frame"
VALID = "good"
TYPE_MISMATCH = "misfit"
MALFORMED = "malformed"


def with_attributes(lines: DataFrame) -> DataFrame:
    """Add an ``attributes`` map column, which is null for lines that are not row elements."""
    extracted = with_column_evaluated_once(
        lines, "listed", expr(xml.extract_attributes("line"))
    )
    resolved = extracted.withColumn(
        "listed", expr(xml.resolve_character_references("listed"))
    )
    return with_column_evaluated_once(
        resolved, "attributes", expr(xml.attribute_map("listed"))
    ).drop("listed")


def parse_row_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are row elements, with their ``attributes``. No manifest is needed."""
    return with_attributes(lines).filter(col("attributes").isNotNull())


def typed_value(field: StructField) -> str:
    """Build SQL that casts an attribute to its declared type, yielding null if it is missing or cannot be cast."""
    return parse_value(f"attributes[{literal(field.name)}]", field.dataType)


def table_columns(spec: TableSpec) -> list[str]:
    """Build SQL expressions that extract the table's typed, renamed columns from ``attributes``."""
    return [
        f"{typed_value(field)} AS {quote_identifier(name)}"
        for name, field in spec.fields_by_column.items()
    ]


def by_source(manifest: Manifest, sql: Callable[[TableSpec], str]) -> Column:
    """Build a CASE expression on each line's ``source_name``, so all sources are processed in one scan."""
    branches = " ".join(
        f"WHEN {literal(spec.source_name)} THEN {sql(spec)}" for spec in manifest
    )
    return expr(f"CASE source_name {branches} END")


def case_by_declared_type(
    spec: TableSpec, field_name: str, sql: Callable[[DataType], str]
) -> str:
    """Build a SQL CASE on the declared type of the field named by ``field_name``; unknown fields yield null.

    Intended for iterating over a row's attributes. Inlining a separate check for each of dozens of fields
    would generate a Java method too large for the JIT compiler, and run several times slower.
    """
    names = defaultdict(list)
    for field in spec.raw_schema:
        names[field.dataType].append(field.name)
    branches = (
        f"WHEN {field_name} IN {literal_list(names[data_type])} THEN {sql(data_type)}"
        for data_type in names
    )
    return f"CASE {' '.join(branches)} END"


def misfit_fields(spec: TableSpec) -> str:
    """Build SQL for the array of a row's fields whose values do not match their declared types."""
    is_mismatch = case_by_declared_type(
        spec, "field", lambda data_type: f"{parse_value('value', data_type)} IS NULL"
    )
    return f"map_keys(map_filter(attributes, (field, value) -> {is_mismatch} <=> true))"


def classify_file(
    lines: DataFrame, spec: TableSpec, empty_is_null: bool = False
) -> DataFrame:
    """Add ``attributes``, the typed and renamed ``row``, and ``kind`` to the lines of one source."""
    lines = with_attributes(lines)
    if empty_is_null:
        is_string = case_by_declared_type(
            spec, "field", lambda data_type: str(data_type == StringType())
        )
        filtered_attributes = f"map_filter(attributes, (field, value) -> value != '' OR coalesce({is_string}, true))"
        lines = lines.withColumn("attributes", expr(filtered_attributes))
    typed_lines = with_column_evaluated_once(
        lines, "row", expr(f"struct({', '.join(table_columns(spec))})")
    )
    # If every attribute parsed there is no type mismatch, so nearly all rows skip the per-field check.
    null_checks = (
        f"row.{quote_identifier(name)} IS NULL" for name in spec.column_names
    )
    non_null_count = size(array_remove(expr(f"array({', '.join(null_checks)})"), True))
    has_unparsed = non_null_count < xml.attribute_count("attributes")
    return typed_lines.withColumn(
        "kind", _classify_line(has_unparsed & (size(expr(misfit_fields(spec))) > 0))
    )


def classify_sources(lines: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``attributes`` and ``kind`` to lines from multiple sources, dropping sources not in the manifest."""
    has_type_mismatch = size(by_source(manifest, misfit_fields)) > 0
    return with_attributes(filter_by_manifest(lines, manifest)).withColumn(
        "kind", _classify_line(has_type_mismatch)
    )


def _classify_line(has_type_mismatch: Column) -> Column:
    non_row_kind = when(xml.is_envelope(col("line")), ENVELOPE).otherwise(MALFORMED)
    return (
        when(col("attributes").isNull(), non_row_kind)
        .when(has_type_mismatch, TYPE_MISMATCH)
        .otherwise(VALID)
    )


def is_valid() -> Column:
    """Return a predicate matching classified lines that become table rows."""
    return col("kind") == VALID


def is_invalid() -> Column:
    """Return a predicate matching classified lines that should be quarantined."""
    return col("kind").isin(TYPE_MISMATCH, MALFORMED)


def parse_valid_rows(
    lines: DataFrame, spec: TableSpec, *passthrough_columns: str
) -> DataFrame:
    """Return one typed row per valid line of one source, with ``passthrough_columns`` appended."""
    # Avoid a filter: the optimizer would derive a constraint from it for every subset of the columns.
    return classify_file(lines, spec).select(
        inline(when(is_valid(), array("row"))), *passthrough_columns
    )


def split_file(
    lines: DataFrame, spec: TableSpec, empty_is_null: bool = False
) -> DataFrame:
    """Route each line of one source to ``good`` as a typed row, ``bad`` as ``(line_id, reason, line)``, or neither."""
    invalid_line = struct("line_id", col("kind").alias("reason"), "line")
    return classify_file(lines, spec, empty_is_null).select(
        when(is_valid(), col("row")).alias("good"),
        when(is_invalid(), invalid_line).alias("bad"),
    )


def mark_malformed(lines: DataFrame) -> DataFrame:
    """Mark all lines as malformed without classifying them, returning ``(line_id, reason, line)`` for quarantine."""
    return lines.select("line_id", lit(MALFORMED).alias("reason"), "line")

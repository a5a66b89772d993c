"""Validate raw exports against the manifest before they are loaded.

All jobs take lines as ``(line_id, run_date, source_name, line)``, from the line archive or from
:func:`threadmill.sources.raw_files.read_export`, and parse each line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    count_if,
    every,
    explode,
    map_keys,
    size,
)

from threadmill.functions import xml
from threadmill.functions.values import literal_array
from threadmill.ingest import parsing
from threadmill.sources.documents import Documents
from threadmill.sources.line_archive import filter_by_manifest
from threadmill.sources.manifest import FORUM_MANIFEST, Manifest
from threadmill.sources.raw_files import count_and_check_end
from threadmill.sources.tables import write_table

FILE_KEYS = ("run_date", "source_name")


def _required_fields(manifest: Manifest) -> Column:
    return parsing.by_source(
        manifest,
        lambda spec: literal_array(f.name for f in spec.raw_schema if not f.nullable),
    )


def _optional_fields(manifest: Manifest) -> Column:
    return parsing.by_source(
        manifest,
        lambda spec: literal_array(f.name for f in spec.raw_schema if f.nullable),
    )


def audit_lines(lines: DataFrame, manifest: Manifest = FORUM_MANIFEST) -> DataFrame:
    """Count each file's lines by kind and report whether the file is complete.

    ``missing_required`` counts the valid lines that lack an attribute the manifest requires.
    """
    return count_and_check_end(
        parsing.classify_sources(lines, manifest),
        FILE_KEYS,
        **_count_aggregations(manifest),
    )


def audit_documents(
    documents: Documents, manifest: Manifest = FORUM_MANIFEST
) -> DataFrame:
    """Compute :func:`audit_lines` metrics per source for free-layout documents, counting each row element as a line.

    A source is complete if all its documents are well-formed. Rows in malformed documents are not counted.
    """
    aggregations = [
        expr.alias(name) for name, expr in _count_aggregations(manifest).items()
    ]
    counts = (
        parsing.classify_sources(documents.rows, manifest)
        .groupBy("source_name")
        .agg(*aggregations)
    )
    completeness = (
        filter_by_manifest(documents.verdicts, manifest)
        .groupBy("source_name")
        .agg(every("well_formed").alias("complete"))
    )
    return counts.join(completeness, "source_name", "right").fillna(0)


def _count_aggregations(manifest: Manifest) -> dict[str, Column]:
    is_missing_required = (
        size(array_except(_required_fields(manifest), map_keys("attributes"))) > 0
    )
    return {
        "line_count": count("*"),
        "frame_lines": count_if(col("kind") == parsing.ENVELOPE),
        "good_lines": count_if(parsing.is_valid()),
        "bad_lines": count_if(parsing.is_invalid()),
        "missing_required": count_if(parsing.is_valid() & is_missing_required),
    }


def bad_lines(lines: DataFrame, manifest: Manifest = FORUM_MANIFEST) -> DataFrame:
    """Return invalid lines unchanged, with a ``reason`` of ``malformed`` or ``misfit`` (type mismatch)."""
    classified = parsing.classify_sources(lines, manifest)
    return classified.filter(parsing.is_invalid()).select(
        "line_id", *FILE_KEYS, col("kind").alias("reason"), "line"
    )


def quarantine_invalid_lines(
    lines: DataFrame, path: str, manifest: Manifest = FORUM_MANIFEST
) -> DataFrame:
    """Overwrite the table at ``path`` with :func:`bad_lines`, partitioned by run date and source, and return it."""
    return write_table(bad_lines(lines, manifest), path, partition_by=FILE_KEYS)


def detect_schema_drift(
    lines: DataFrame, manifest: Manifest = FORUM_MANIFEST
) -> DataFrame:
    """Report schema drift from the manifest as ``(run_date, source_name, attribute, issue, row_count)``.

    The issues are ``unknown`` (the attribute is not in the manifest), ``misfit`` (a value does not match
    its type), ``missing_required`` and ``never_present`` (an optional attribute that no row has).

    Rows are pre-aggregated by signature: the fields present and those with type mismatches. Even a
    large file has few distinct signatures, and only these are compared with the manifest.
    """
    signature_counts = (
        parsing.parse_row_lines(filter_by_manifest(lines, manifest))
        .groupBy(
            *FILE_KEYS,
            map_keys("attributes").alias("fields"),
            parsing.by_source(manifest, parsing.misfit_fields).alias("misfits"),
        )
        .count()
    )
    required = _required_fields(manifest)
    optional = _optional_fields(manifest)
    fields_by_issue = {
        "unknown": array_except("fields", concat(required, optional)),
        "misfit": col("misfits"),
        "missing_required": array_except(required, "fields"),
        "never_present": array_except(optional, "fields"),
    }
    issue_counts = (
        signature_counts.withColumns(fields_by_issue)
        .unpivot([*FILE_KEYS, "count"], list(fields_by_issue), "issue", "affected")
        .withColumn("field", explode("affected"))
        .groupBy(*FILE_KEYS, "field", "issue")
        .agg(F.sum("count").alias("row_count"))
    )

    # The row marker is an unknown field in every row, so a file's maximum count equals its row count.
    affects_all_rows = col("row_count") == F.max("row_count").over(
        Window.partitionBy(*FILE_KEYS)
    )
    return (
        issue_counts.withColumn(
            "holds", (col("issue") != "never_present") | affects_all_rows
        )
        .filter(col("holds") & (col("field") != xml.ROW_MARKER))
        .select(
            *FILE_KEYS,
            xml.attribute_name("field").alias("attribute"),
            "issue",
            "row_count",
        )
    )

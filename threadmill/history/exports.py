"""Change data capture from successive full exports.

All jobs take lines as ``(line_id, run_date, source_name, line)`` and process only the valid ones. Rows
without an id are ignored, and rows that share an id within a file are deduplicated by keeping the last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when
from pyspark.sql.types import DataType, StringType, TimestampType

from threadmill.functions.values import literal, literal_array, parse_value
from threadmill.ingest import parsing
from threadmill.operators.ranking import latest_per_key
from threadmill.sources.line_archive import filter_by_manifest, get_run_dates
from threadmill.sources.manifest import FORUM_MANIFEST, Manifest, TableSpec
from threadmill.sources.stored_tables import VersionedTable

_DIGEST_LENGTH = 64


def diff_exports(
    lines: DataFrame,
    old_date: date,
    new_date: date,
    manifest: Manifest = FORUM_MANIFEST,
) -> DataFrame:
    """Return ``(table_name, id, change, changed_columns)`` for rows added, removed or changed between two exports.

    Typed values are compared, so attribute order, quoting and formatting do not matter, while null
    differs from the empty string. All tables for both dates are processed in one scan and one shuffle.
    """
    by_source = partial(parsing.by_source, manifest)

    def get_latest_values(run_date: date) -> Column:
        return max_by("cells", when(col("run_date") == run_date, col("line_id")))

    rows = (
        parsing.classify_sources(
            lines.filter(col("run_date").isin(old_date, new_date)), manifest
        )
        .filter(parsing.is_valid())
        .withColumn(
            "id",
            by_source(
                lambda spec: f"string({parsing.typed_value(spec.fields_by_column['id'])})"
            ),
        )
        .withColumn("cells", by_source(_comparison_values))
        .filter(col("id").isNotNull())
    )
    before, after = col("before"), col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = F.filter(
        by_source(lambda spec: literal_array(spec.column_names)),
        lambda _, index: (change_type == "changed")
        & ~before[index].eqNullSafe(after[index]),
    )
    return (
        rows.groupBy("id", "source_name")
        .agg(
            get_latest_values(old_date).alias("before"),
            get_latest_values(new_date).alias("after"),
        )
        .filter(~before.eqNullSafe(after))
        .select(
            by_source(lambda spec: literal(spec.table_name)).alias("table_name"),
            "id",
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
        )
    )


def _comparison_values(spec: TableSpec) -> str:
    """Build SQL that normalizes a row's values to short strings for equality comparison.

    Long strings are replaced by their SHA-256 hash to avoid shuffling post bodies.
    """

    def normalize_value(data_type: DataType) -> str:
        value = parse_value("attributes[field]", data_type)
        if isinstance(data_type, StringType):
            return f"if(octet_length({value}) < {_DIGEST_LENGTH}, {value}, sha2({value}, 256))"
        return (
            f"string(unix_micros({value}))"
            if isinstance(data_type, TimestampType)
            else f"string({value})"
        )

    value_sql = parsing.case_by_declared_type(spec, "field", normalize_value)
    return f"transform({literal_array(spec.raw_schema.names)}, field -> {value_sql})"


def merge_exports(lines: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Merge pending exports into a source's stored current-state table and return it.

    The table has one row per id ever seen, with the values from the latest export containing that id,
    plus ``first_seen``, ``last_seen`` and ``deleted``. Previously applied exports are skipped.
    """
    schema = (
        f"{spec.table_schema.toDDL()}, first_seen date, last_seen date, deleted boolean"
    )
    return _apply_exports(
        VersionedTable(lines.sparkSession, path, schema), lines, spec, merge_export
    )


def merge_export(current: DataFrame, export: DataFrame, run_date: date) -> DataFrame:
    """Upsert an export's rows and soft-delete the rows missing from it.

    An empty export is treated as a failed export, so it deletes nothing.
    """
    if export.isEmpty():
        return current
    value_columns = [name for name in export.columns if name != "line_id"]
    incoming = export.withColumns(
        {"first_seen": lit(run_date), "last_seen": lit(run_date)}
    )
    return (
        incoming.unionByName(current.drop("deleted"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            max_by(struct(*value_columns), struct("last_seen", "line_id")).alias(
                "latest"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "latest.*",
            "first_seen",
            "last_seen",
            (col("last_seen") < run_date).alias("deleted"),
        )
    )


def track_versions(
    lines: DataFrame, spec: TableSpec, tracked: Sequence[str], path: str
) -> DataFrame:
    """Update the stored SCD Type 2 history of the ``tracked`` columns and return it.

    The history has one row ``(id, valid_from, valid_to, *tracked)`` per run of consecutive exports in which
    an id was present with the same values. ``valid_to`` is the date of the first export after the run, or
    null for the current version. Previously applied exports are skipped.
    """
    schema = f"{spec.schema_of('id').toDDL()}, valid_from date, valid_to date, {spec.schema_of(*tracked).toDDL()}"
    table = VersionedTable(lines.sparkSession, path, schema)
    return _apply_exports(table, lines, spec, partial(extend_versions, tracked=tracked))


def extend_versions(
    history: DataFrame, export: DataFrame, run_date: date, tracked: Sequence[str]
) -> DataFrame:
    """Apply an export by closing outdated versions and opening new ones. Already closed versions are not shuffled."""
    incoming = latest_per_key(
        export.select("id", "line_id", struct(*tracked).alias("now")),
        ["id"],
        ["line_id"],
    )
    current = history.filter(col("valid_to").isNull()).select(
        "id", "valid_from", struct(*tracked).alias("was")
    )
    has_changed = ~col("was").eqNullSafe(col("now"))

    def build_version(valid_from: Column, valid_to: Column, values: Column) -> Column:
        return struct(
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            values.alias("values"),
        )

    existing_version = build_version(
        col("valid_from"), when(has_changed, run_date), col("was")
    )
    new_version = build_version(
        lit(run_date), lit(None).cast("date"), when(has_changed, col("now"))
    )
    return (
        current.join(incoming, "id", "full")
        .select("id", inline(array(existing_version, new_version)))
        .filter(col("values").isNotNull())
        .select("id", "valid_from", "valid_to", "values.*")
        .unionByName(history.filter(col("valid_to").isNotNull()))
    )


def _apply_exports(
    table: VersionedTable,
    lines: DataFrame,
    spec: TableSpec,
    merge: Callable[[DataFrame, DataFrame, date], DataFrame],
) -> DataFrame:
    lines = filter_by_manifest(lines, [spec])
    applied = table.versions()
    pending = [run_date for run_date in get_run_dates(lines) if run_date not in applied]
    if applied and pending and pending[0] < applied[-1]:
        raise ValueError(
            f"{table.path} is as of {applied[-1]}; rebuild it to include the export of {pending[0]}"
        )

    rows = parsing.parse_valid_rows(lines, spec, "line_id", "run_date").filter(
        col("id").isNotNull()
    )
    for run_date in pending:
        export = rows.filter(col("run_date") == run_date).drop("run_date")
        table.commit(merge(table.read(), export, run_date), run_date)
    return table.read()

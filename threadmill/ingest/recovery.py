"""Recover rows that were split across lines or concatenated on one line.

A *run* is a sequence of consecutive malformed lines. Concatenated without line endings, they often contain
complete ``row`` elements. Recovery is strict: an element is accepted only if it is well-formed as is,
passes type validation and is outside any comment, processing instruction or CDATA section.

A run can cover an entire file, so runs are split into blocks of bounded size. Blocks are split at ``<``,
which cannot occur inside an element, and only small per-block summaries are collected in a single task.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    every,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from threadmill.functions import xml
from threadmill.ingest import parsing
from threadmill.operators.ranking import with_running_totals
from threadmill.session import run_concurrent_actions, session_settings
from threadmill.sources.line_archive import filter_by_manifest
from threadmill.sources.manifest import FORUM_MANIFEST, Manifest, TableSpec
from threadmill.sources.tables import write_table
from threadmill.sources.workspace import materialize, generate_temp_path

FILE_KEYS = ("origin", "run_date", "source_name", "document")
_BLOCK_KEYS = (*FILE_KEYS, "run", "block")

# Number of consecutive line ids per span (bucket) for cumulative sums. Does not affect results.
_IDS_PER_SPAN = 1024

_OPENING = "|".join(map(re.escape, xml.SECTION_DELIMITERS))
_CLOSED_SECTION = "|".join(
    f"{re.escape(opening)}.*?{re.escape(closing)}"
    for opening, closing in xml.SECTION_DELIMITERS.items()
)
_UNCLOSED_OPENING = rf"(?s)^(?:[^<]++|{_CLOSED_SECTION}|(?!{_OPENING})<)*+({_OPENING}|)"
_TOKEN = rf"(?s){_CLOSED_SECTION}|(?:{_OPENING}).*+|{xml.ROW_ELEMENT}|{xml.SPACE}++|.[^< \t\r\n]*+"


class RecoveryResult(NamedTuple):
    """The elements recovered from malformed lines, and the lines that were fully recovered."""

    elements: DataFrame  # file keys, line_id, position, last_line_id, id, element, attributes and good_source
    spent_lines: DataFrame  # (origin, line_id) of lines containing only recovered elements and whitespace


def recover_elements(
    lines: DataFrame, manifest: Manifest = FORUM_MANIFEST, block_lines: int = 8192
) -> RecoveryResult:
    """Recover row elements from classified lines with columns :data:`FILE_KEYS`, ``line_id``, ``line`` and ``kind``."""
    blocks = _build_blocks(lines, block_lines)
    # Each block explodes into thousands of rows, so Spark must not coalesce these small partitions.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = _split_token_segments(
        blocks.repartition(num_partitions, *_BLOCK_KEYS).join(
            _find_open_sections(blocks), list(_BLOCK_KEYS)
        )
    )
    tokens = _materialize_by_source(
        parsing.classify_sources(_tokens(segments), manifest), manifest
    )

    valid_elements = tokens.filter(parsing.is_valid()).select(
        *FILE_KEYS,
        "token",
        array_min("line_ids").alias("line_id"),
        array_max("line_ids").alias("last_line_id"),
        parsing.by_source(manifest, _id_as_text).alias("id"),
        col("line").alias("element"),
        "attributes",
        "good_source",
    )
    position = row_number().over(
        Window.partitionBy("origin", "line_id").orderBy("token")
    )

    line_tokens = tokens.select("origin", explode("line_ids").alias("line_id"), "kind")
    recovered_lines = (
        line_tokens.groupBy("origin", "line_id")
        .agg(every(parsing.is_valid()).alias("spent"))
        .filter("spent")
    )
    return RecoveryResult(
        valid_elements.withColumn("position", position).drop("token"),
        recovered_lines.drop("spent"),
    )


def load_with_recovered_rows(
    lines: DataFrame, output_dir: str, manifest: Manifest = FORUM_MANIFEST
) -> DataFrame:
    """Write valid and recovered rows as typed tables, and return the lineage of the recovered rows.

    Writes to ``output_dir``: ``<table>.parquet`` partitioned by origin and run date, ``recovered.parquet``, and
    ``quarantine.parquet`` with every invalid line that was not fully recovered. A rerun overwrites them all.
    """
    classified = parsing.classify_sources(lines, manifest).withColumn(
        "line", when(parsing.is_invalid(), col("line"))
    )
    classified = _materialize_by_source(classified, manifest)
    elements, recovered_lines = recover_elements(classified, manifest)

    load_columns = [
        "origin",
        "run_date",
        col("good_source").alias("source_name"),
        "attributes",
    ]
    rows = (
        classified.filter(parsing.is_valid())
        .select(*load_columns)
        .union(elements.select(*load_columns))
    )
    outputs = {
        spec.table_name: filter_by_manifest(rows, [spec]).selectExpr(
            *parsing.table_columns(spec), "origin", "run_date"
        )
        for spec in manifest
    }
    invalid_lines = classified.filter(isnull("good_source") & parsing.is_invalid())
    unrecovered_lines = invalid_lines.join(
        recovered_lines, ["origin", "line_id"], "left_anti"
    )
    outputs["quarantine"] = unrecovered_lines.select(
        *FILE_KEYS, "line_id", col("kind").alias("reason"), "line"
    )
    run_concurrent_actions(
        lines.sparkSession,
        lambda name: write_table(
            outputs[name], f"{output_dir}/{name}.parquet", FILE_KEYS[:2]
        ),
        outputs,
    )

    lineage = elements.select(
        *FILE_KEYS[:3], "line_id", "position", "last_line_id", "id", "element"
    )
    return write_table(lineage, f"{output_dir}/recovered.parquet")


def _materialize_by_source(classified: DataFrame, manifest: Manifest) -> DataFrame:
    """Materialize classified rows partitioned by ``good_source``: the source name for valid rows, otherwise null.

    Filtering on that column lets each table, and the quarantine, read only its own partition.
    """
    spark = classified.sparkSession
    with_partition_key = classified.withColumn(
        "good_source", when(parsing.is_valid(), col("source_name"))
    )
    # A task sorts by partition column unless it is allowed more concurrent writers than there are output partitions.
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(manifest) + 2)}
    ):
        return write_table(
            with_partition_key,
            generate_temp_path(spark, "step"),
            partition_by=["good_source"],
        )


def _id_as_text(spec: TableSpec) -> str:
    field = spec.fields_by_column.get("id")
    return f"string({parsing.typed_value(field) if field else 'NULL'})"


def _build_blocks(lines: DataFrame, block_lines: int) -> DataFrame:
    """Return one row per block, with its ``text`` and the ``line_ids`` and ``lengths`` of its parts.

    When a line starts a new block, any text before its first ``<`` goes to the previous block.
    """
    is_malformed = col("kind") == parsing.MALFORMED
    text = col("text")
    has_tag = coalesce(col("text").contains("<"), lit(False)).cast("long")
    texts = lines.select(
        *FILE_KEYS, "line_id", when(is_malformed, col("line")).alias("text")
    )
    with_counts = _with_cumulative_sums(
        texts, run=text.isNull().cast("long"), tags=has_tag
    )
    malformed = with_counts.filter(text.isNotNull()).withColumn(
        "text", regexp_replace(text, r"\r\z", "")
    )

    def build_part(tag_count: Column, part_text: Column) -> Column:
        return struct(
            floor(tag_count / block_lines).alias("block"), part_text.alias("part")
        )

    prefix = substring_index(text, "<", 1)
    line_parts = array(
        build_part(col("tags") - has_tag, prefix),
        build_part(col("tags"), substr(text, F.length(prefix) + 1)),
    )
    parts = malformed.select(*FILE_KEYS, "run", "line_id", inline(line_parts)).filter(
        "part != ''"
    )
    sorted_parts = sort_array(
        collect_list(struct("line_id", col("part").startswith("<"), "part"))
    )
    grouped = parts.groupBy(*_BLOCK_KEYS).agg(sorted_parts.alias("parts"))
    return materialize(
        grouped.select(
            *_BLOCK_KEYS,
            array_join("parts.part", "").alias("text"),
            col("parts.line_id").alias("line_ids"),
            transform("parts.part", lambda part: F.length(part)).alias("lengths"),
        )
    )


def _with_cumulative_sums(lines: DataFrame, **values: Column) -> DataFrame:
    """Add a per-file cumulative sum, ordered by ``line_id``, for each column in ``values``.

    :func:`with_running_totals` takes four passes, so its input is pre-aggregated to one row per span of line ids.
    The lines themselves are read twice and shuffled once, and no window partition exceeds one span.
    """
    span_keys = [*FILE_KEYS, "span"]
    span_sum_columns = {name: col(f"{name}_in_span") for name in values}
    # Lines with a null id sort first.
    span_id = coalesce(floor(col("line_id") / _IDS_PER_SPAN), lit(-(2**63)))
    with_span = lines.withColumns({"span": span_id, **values})
    span_sums = with_span.groupBy(*span_keys).agg(
        *(F.sum(name).alias(f"{name}_in_span") for name in values)
    )
    totals = with_running_totals(span_sums, FILE_KEYS, ["span"], **span_sum_columns)
    offsets = totals.select(
        *span_keys,
        *(
            (col(name) - span_sum_columns[name]).alias(f"{name}_before")
            for name in values
        ),
    )

    running_window = (
        Window.partitionBy(*span_keys)
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = with_span.withColumns(
        {name: F.sum(name).over(running_window) for name in values}
    )
    cumulative_sums = (
        (col(f"{name}_before") + col(name)).alias(name) for name in values
    )
    return local_sums.join(offsets, span_keys).select(*lines.columns, *cumulative_sums)


def _find_open_sections(blocks: DataFrame) -> DataFrame:
    """Return the ``opening`` delimiter of the section each block starts in, or an empty string if there is none.

    A block's ``exits`` array is a state transition table: it maps each possible start section to the end section.
    """
    openings = lit(["", *xml.SECTION_DELIMITERS])

    def get_exit_state(opening: Column) -> Column:
        unclosed_opening = regexp_extract(
            concat(opening, col("text")), _UNCLOSED_OPENING, 1
        )
        return array_position(openings, unclosed_opening).cast("int") - 1

    def append_next_state(states: Column, block: Column) -> Column:
        return concat(
            states, block["exits"][right(states, lit(1)).cast("int")].cast("string")
        )

    transitions = blocks.select(
        *_BLOCK_KEYS, transform(openings, get_exit_state).alias("exits")
    )
    runs = transitions.groupBy(*FILE_KEYS, "run").agg(
        sort_array(collect_list(struct("block", "exits"))).alias("blocks")
    )
    states = (
        split(aggregate("blocks", lit("0"), append_next_state), "")
        .cast("array<int>")
        .alias("state")
    )
    entry_states = runs.select(
        *FILE_KEYS,
        "run",
        inline(arrays_zip(col("blocks.block").alias("block"), states)),
    )
    return entry_states.select(*_BLOCK_KEYS, openings[col("state")].alias("opening"))


def _split_token_segments(blocks: DataFrame) -> DataFrame:
    """Split blocks at ``token`` and line boundaries, returning one row per segment.

    One row per token is flagged ``is_first``. If the token looks like a row element, that row has its text in ``element``.
    """
    tokens = regexp_extract_all(concat("opening", "text"), lit(_TOKEN), 0)
    # Zip tokens with parts so that one pass over the blocks computes the start offsets of both.
    pairs = arrays_zip(
        tokens.alias("text"),
        col("line_ids").alias("line_id"),
        col("lengths").alias("length"),
    )
    exploded = blocks.select(
        *_BLOCK_KEYS,
        F.length("opening").alias("lead"),
        posexplode(pairs).alias("place", "pair"),
    )
    text = col("pair.text")
    with_offsets = exploded.select(
        *_BLOCK_KEYS,
        "place",
        "pair.line_id",
        when(
            text.isNotNull(), greatest(_start(F.length(text)) - col("lead"), lit(0))
        ).alias("token_start"),
        _start(col("pair.length")).alias("line_start"),
        text.rlike(f"^{xml.SPACE}").alias("is_blank"),
        when(text.startswith("<row") & text.endswith("/>"), text).alias("element"),
    )
    token_fields = "token_start, place, is_blank, element, NULL"
    line_fields = "line_start, NULL, NULL, NULL, line_id"
    stacked = with_offsets.selectExpr(
        *_BLOCK_KEYS,
        f"stack(2, {token_fields}, {line_fields}) AS (start, token, is_blank, element, line_id)",
    )

    forward_fill_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("start")
    boundaries = stacked.filter("start is not null").withColumn(
        "is_first", isnotnull("token")
    )
    return boundaries.withColumns(
        {
            name: last(name, True).over(forward_fill_window)
            for name in ("token", "is_blank", "line_id")
        }
    )


def _start(length: Column) -> Column:
    return (
        F.sum(length).over(Window.partitionBy(*_BLOCK_KEYS).orderBy("place")) - length
    )


def _tokens(segments: DataFrame) -> DataFrame:
    """Return one row per non-blank token, with the ``line_ids`` it covers and its element text, if any, as ``line``."""
    # Repartition by token to distribute the parsing of a very long line across all tasks.
    repartitioned = segments.filter("not is_blank").repartition("token", *_BLOCK_KEYS)
    with_line_ids = repartitioned.withColumn(
        "line_ids",
        collect_set("line_id").over(Window.partitionBy("token", *_BLOCK_KEYS)),
    )
    return with_line_ids.filter("is_first").select(
        *FILE_KEYS, "token", "line_ids", col("element").alias("line")
    )

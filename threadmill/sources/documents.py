"""Parallel reader for XML documents with arbitrary formatting, such as pretty-printed or minified files.

XML forbids a raw ``<`` in values and text, so a file can be split on ``<`` and distributed across tasks,
even if it is a terabyte on one line. A task cannot know whether its block starts inside a comment or
similar section, so it scans the block once per possible initial parser state. Merging the block summaries
in order then resolves each block's actual initial state and whether the document is well-formed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_list, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.operators.frames import union_labelled
from threadmill.sources import markup
from threadmill.sources.markup import STATES, BlockScan, has_forbidden_character
from threadmill.sources.raw_files import LINE_ID_TYPE, read_lines
from threadmill.sources.workspace import materialize

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEYS = ["source_name", "document", "block_start"]
_ROWS_PER_BATCH = 1000

# Each record is a row element with its start-tag ordinal in the block per initial state, or a block's scan summaries.
_SCAN_RESULT_SCHEMA = (
    f"source_name string, document string, block_start bigint, line_id {LINE_ID_TYPE}, line string, "
    "numbers array<bigint>, "
    "scans array<struct<state: string, outline: array<string>, is_flawed: boolean, start_tags: bigint>>"
)
_BLOCK_RESOLUTIONS_TYPE = "array<struct<block_start: bigint, assumption: int, opens_root: boolean, well_formed: boolean>>"


class Documents(NamedTuple):
    """XML parsing results. ``rows`` and ``rejected`` have the columns ``(line_id, source_name, line)``."""

    rows: DataFrame  # non-root row elements of well-formed documents, each as one self-closing tag
    rejected: DataFrame  # full text of malformed documents, split on "<"
    verdicts: DataFrame  # (source_name, document, well_formed)

    def of_source(self, source_name: str) -> Documents:
        """Filter all three DataFrames to a single source."""
        return Documents(*(df.where(col("source_name") == source_name) for df in self))


def read_documents(spark: SparkSession, paths: Mapping[str, str]) -> Documents:
    """Read each source's UTF-8 documents from a single file or recursively from a directory."""
    fragments = union_labelled(
        {name: _read_fragments(spark, path) for name, path in paths.items()},
        "source_name",
    )
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_RESULT_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        blocks = groupby(
            records, lambda record: {name: record[name] for name in _BLOCK_KEYS}
        )
        results = (
            block_key | result
            for block_key, block_records in blocks
            for result in _scan_block(block_records)
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    @arrow_udf(_BLOCK_RESOLUTIONS_TYPE)
    def resolve_states(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_resolve_block_states(blocks) for blocks in documents.to_pylist()]
        )

    scan_results = materialize(
        fragments.withColumn("line", col("line").cast("binary")).mapInArrow(
            scan_partition, _SCAN_RESULT_SCHEMA
        )
    )
    summaries = scan_results.where("line is null").groupBy("source_name", "document")
    summaries = summaries.agg(
        collect_list(struct("block_start", "scans")).alias("blocks")
    )
    blocks = materialize(
        summaries.select("source_name", "document", inline(resolve_states("blocks")))
    )
    validation_results = blocks.where("block_start = 0").select(
        "source_name", "document", "well_formed"
    )

    rows = scan_results.join(blocks.where("well_formed"), _BLOCK_KEYS).where(
        "numbers[assumption] > int(opens_root)"
    )
    rejected = _select_document_fragments(
        fragments, validation_results.where("not well_formed")
    )
    return Documents(
        rows.select("line_id", "source_name", "line"), rejected, validation_results
    )


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    fragments = read_lines(spark, path, separator="<", name_by="file_path")
    return fragments.select(
        col("line_id.piece").alias("document"), "line_id.block_start", "line_id", "line"
    )


def _select_document_fragments(pieces: DataFrame, documents: DataFrame) -> DataFrame:
    """Select the given documents' fragments. Concatenating them with ``<`` in ``line_id`` order rebuilds each document."""
    return pieces.join(documents, _BLOCK_KEYS[:2], "left_semi").select(
        "line_id", "source_name", "line"
    )


def _scan_block(pieces: Iterable[dict]) -> Iterator[dict]:
    scans = [BlockScan(state) for state in STATES]
    is_document_start = False
    for index, fragment in enumerate(pieces):
        text = fragment["line"].decode(errors="surrogateescape")
        if index == 0 and fragment["block_start"] == 0:
            # This is the text before the first "<". The initial state is known, so one scan is enough.
            scans, is_document_start = scans[:1], not text
            scans[0].read_text(text)
            continue
        rows = [
            None if scan.is_flawed else scan.read(text, is_document_start)
            for scan in scans
        ]
        is_document_start = False
        if has_forbidden_character(text):
            for scan in scans:
                scan.is_flawed = True
        elif any(rows):
            tag_ordinals = [
                scan.start_tags if row else None for scan, row in zip(scans, rows)
            ]
            yield {
                "line_id": fragment["line_id"],
                "line": next(filter(None, rows)),
                "numbers": tag_ordinals,
            }
    yield {"scans": [vars(scan) for scan in scans]}


def _resolve_block_states(blocks: list[dict]) -> list[dict]:
    """Resolve the initial state of each block in a document. There is one block per file split, regardless of row count."""
    document_scan, resolutions = BlockScan(), []
    for block in sorted(blocks, key=lambda block: block["block_start"]):
        state_index = STATES.index(document_scan.state)
        opens_root = not document_scan.outline
        resolutions.append(
            {
                "block_start": block["block_start"],
                "assumption": state_index,
                "opens_root": opens_root,
            }
        )
        scan = BlockScan(**block["scans"][state_index])
        document_scan.extend(scan.outline)
        document_scan.state, document_scan.is_flawed = (
            scan.state,
            document_scan.is_flawed or scan.is_flawed,
        )
    return [
        resolution | {"well_formed": document_scan.is_whole_document()}
        for resolution in resolutions
    ]

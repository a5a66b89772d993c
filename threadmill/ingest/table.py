"""Convert XML exports into the Parquet tables of a dated snapshot."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    substr,
    when,
    xxhash64,
)

from threadmill.ingest import parsing
from threadmill.operators.frames import observe_metrics
from threadmill.session import as_they_finish
from threadmill.sources import filesystem, layout, raw_files
from threadmill.sources.documents import Documents, read_documents
from threadmill.sources.manifest import Manifest, TableSpec
from threadmill.sources.snapshots import CommitRecord, StagingArea, read_commit_record

log = logging.getLogger(__name__)

# Validation hook applied to a table's typed rows before they are written. It may fail the write.
Check = Callable[[TableSpec, DataFrame], DataFrame]

_Export = tuple[DataFrame, DataFrame | None]

# Bitmap size used by Spark's bitmap_construct_agg.
_BITMAP_BITS = 32_768


class IngestError(RuntimeError):
    """Raised when an export or table is rejected. The existing table and quarantine are left unchanged."""


@dataclass(frozen=True)
class IngestOptions:
    """Parsing and validation options for an export.

    ``require_complete`` rejects a file that does not end with its closing root tag.
    ``max_bad_lines`` rejects a file with more invalid lines than the limit; by default any number may be
    quarantined. ``empty_is_null`` treats an empty value in a non-string field as null, not a type mismatch.

    ``free_layout`` reads each file as one XML document, regardless of line breaks. A malformed
    document is then rejected if ``require_complete`` is set, and otherwise quarantined in full.
    """

    require_complete: bool = True
    max_bad_lines: int | None = None
    free_layout: bool = False
    empty_is_null: bool = False


DEFAULT_OPTIONS = IngestOptions()


def ingest_table(
    spark: SparkSession,
    spec: TableSpec,
    root: str,
    run_date: date,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> CommitRecord:
    """Load ``raw/<run_date>/<Source>.xml`` into ``parquet/<run_date>/<table>.parquet``.

    Valid lines become rows and invalid lines are quarantined; nothing is cleaned or
    deduplicated. Existing output for the same source and run date is overwritten.
    """
    (commit,) = ingest_tables(spark, [spec], root, run_date, options)
    return commit


def ingest_tables(
    spark: SparkSession,
    specs: Manifest,
    root: str,
    run_date: date,
    options: IngestOptions = DEFAULT_OPTIONS,
    *,
    attempt: int = 1,
    check: Check | None = None,
    documents: Documents | None = None,
) -> Iterator[CommitRecord]:
    """Stage tables concurrently and publish them in order, stopping at the first failure.

    Files are validated first, to avoid staging tables that an earlier missing or truncated file would cancel.
    Pass ``documents`` to avoid rereading free-layout files that the caller has already read.
    """

    def open_export(spec: TableSpec) -> _Export:
        return _open_export(
            spark,
            spec,
            layout.raw_file(root, run_date, spec.source_name),
            options,
            documents,
        )

    def stage_export(spec_and_export: tuple[TableSpec, _Export]) -> CommitRecord:
        spec, (lines, rejected) = spec_and_export
        path = layout.raw_file(root, run_date, spec.source_name)
        row_count, invalid_count = _stage_table(
            staging, spec, lines, rejected, options, check
        )
        if options.max_bad_lines is not None and invalid_count > options.max_bad_lines:
            raise IngestError(
                f"{path} has {invalid_count} bad lines, over {options.max_bad_lines}"
            )
        log.info(
            "%s: %d rows loaded, %d lines quarantined", path, row_count, invalid_count
        )
        return CommitRecord(spec.table_name, row_count, invalid_count, attempt)

    exports, error = _open_exports_until_failure(spark, open_export, specs)
    with StagingArea(spark, root, run_date) as staging, as_they_finish(
        spark, stage_export, zip(specs, exports)
    ) as commits:
        for spec, commit in zip(specs, commits):
            quarantine_path = layout.quarantine_partition(
                root, run_date, spec.source_name
            )
            staging.publish(commit, spec.declared_schema, quarantine_path)
            yield commit
    if error is not None:
        raise error


def _open_exports_until_failure(
    spark: SparkSession, open_export: Callable[[TableSpec], _Export], specs: Manifest
) -> tuple[list[_Export], Exception | None]:
    """Return the exports preceding the first failure, and the error, if any, to raise after publishing them."""
    exports = []
    with as_they_finish(spark, open_export, specs) as results:
        try:
            for export in results:
                exports.append(export)
        except Exception as error:
            return exports, error
    return exports, None


def _open_export(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    options: IngestOptions,
    documents: Documents | None,
) -> _Export:
    """Return the lines to validate and the lines of rejected documents, if any."""
    if not filesystem.exists(spark, path):
        raise IngestError(f"{path} is missing")
    if not options.free_layout:
        if options.require_complete and not raw_files.is_complete(spark, path):
            raise IngestError(f"{path} does not end with a closing root tag")
        return raw_files.read_lines(spark, path), None

    source_docs = (
        documents or read_documents(spark, {spec.source_name: path})
    ).of_source(spec.source_name)
    doc_count, malformed_doc = source_docs.verdicts.agg(
        count("*"), F.min(when(~col("well_formed"), col("document")))
    ).first()
    if options.require_complete and (malformed_doc or not doc_count):
        raise IngestError(
            f"{malformed_doc or path} is not well-formed up to its closing root tag"
        )
    return source_docs.rows, source_docs.rejected if malformed_doc else None


def _stage_table(
    staging: StagingArea,
    spec: TableSpec,
    lines: DataFrame,
    rejected: DataFrame | None,
    options: IngestOptions,
    check: Check | None,
) -> tuple[int, int]:
    """Write the table and its quarantine to staging, and return both row counts.

    Lines are pipelined from the parser to the writer, so nothing is cached on the executors. A file
    is read a second time only if it has invalid lines to quarantine. The first pass records their
    hashes in a bitmap, so the second can skip parsing lines whose bit is not set.
    """
    parsed = parsing.split_file(lines, spec, options.empty_is_null)
    observed, observation = observe_metrics(
        parsed, bad=bitmap_construct_agg(when(isnotnull("bad"), _bit_index("bad.line")))
    )
    valid_rows = observed.filter("good is not null").select("good.*")
    table_path = layout.snapshot_table(staging.root, staging.run_date, spec.table_name)
    row_count = staging.write(
        check(spec, valid_rows) if check else valid_rows, table_path
    )["rows"]

    candidate_lines = lines.filter(_is_in_bitmap("line", observation.get["bad"]))
    invalid_lines = (
        parsing.split_file(candidate_lines, spec, options.empty_is_null)
        .filter("bad is not null")
        .select("bad.*")
    )
    if rejected is not None:
        invalid_lines = invalid_lines.unionByName(parsing.mark_malformed(rejected))
    quarantine_path = layout.quarantine_partition(
        staging.root, staging.run_date, spec.source_name
    )
    return row_count, staging.write(invalid_lines, quarantine_path)["rows"]


def _bit_index(line_column: str) -> Column:
    return pmod(xxhash64(line_column), lit(_BITMAP_BITS))


def _is_in_bitmap(line_column: str, bitmap: bytes) -> Column:
    """Check whether a line's bit is set. An empty bitmap yields a literal false, so Spark skips the scan."""
    flags = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").tobytes()
    return (
        substr(lit(flags), _bit_index(line_column) + 1, lit(1)) == b"\x01"
        if any(flags)
        else lit(False)
    )


def read_ingested(
    spark: SparkSession, spec: TableSpec, root: str, run_date: date
) -> DataFrame:
    """Read a committed table. Raise :class:`IngestError` if it has no commit record, such as after a partial write."""
    path = layout.snapshot_table(root, run_date, spec.table_name)
    if read_commit_record(spark, path) is None:
        raise IngestError(f"{path} is not a finished table")
    return spark.read.schema(spec.table_schema).parquet(path)

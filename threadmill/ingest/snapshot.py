"""Ingest all tables for a run date, resume an interrupted ingest, and backfill all run dates."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from threadmill.ingest.table import (
    DEFAULT_OPTIONS,
    Check,
    IngestError,
    IngestOptions,
    ingest_tables,
)
from threadmill.session import run_concurrent_actions
from threadmill.sources import filesystem, layout, raw_files
from threadmill.sources.manifest import FORUM_MANIFEST, Manifest, load_manifest
from threadmill.sources.snapshots import CommitRecord, read_commit_record

log = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"
CANCELLED = "cancelled"


class TableOutcome(NamedTuple):
    """The backfill result for one table. ``row_count`` is ``None`` unless the table was loaded."""

    run_date: date
    table_name: str
    status: str
    row_count: int | None = None


def _resolve_manifest(spark: SparkSession, manifest: Manifest | str) -> Manifest:
    return load_manifest(spark, manifest) if isinstance(manifest, str) else manifest


def ingest_snapshot(
    spark: SparkSession,
    root: str,
    run_date: date,
    manifest: Manifest | str = FORUM_MANIFEST,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> list[CommitRecord]:
    """Load every table for a run date in manifest order, stopping at the first failure.

    All jobs in this module also accept the path to a JSON manifest as ``manifest``.
    """
    return list(
        ingest_tables(
            spark, _resolve_manifest(spark, manifest), root, run_date, options
        )
    )


def resume_snapshot(
    spark: SparkSession,
    root: str,
    run_date: date,
    manifest: Manifest | str = FORUM_MANIFEST,
    options: IngestOptions = DEFAULT_OPTIONS,
    check: Check | None = None,
) -> list[CommitRecord]:
    """Load the uncommitted tables for a run date, and return the commit records of all tables.

    A table is committed only once its commit record is written, which happens last. Tables that an
    interrupted attempt left without one are reloaded. ``check`` is applied to each table's typed rows
    before they are written; if it fails the write, the table stays uncommitted and the attempt aborts.
    """

    def read_commit_records() -> list[CommitRecord | None]:
        return [
            read_commit_record(
                spark, layout.snapshot_table(root, run_date, spec.table_name)
            )
            for spec in specs
        ]

    specs = _resolve_manifest(spark, manifest)
    attempt = _register_attempt(spark, root, run_date)
    pending_specs = [
        spec for spec, commit in zip(specs, read_commit_records()) if commit is None
    ]
    list(
        ingest_tables(
            spark, pending_specs, root, run_date, options, attempt=attempt, check=check
        )
    )
    return read_commit_records()


def _register_attempt(spark: SparkSession, root: str, run_date: date) -> int:
    attempts_dir = f"{layout.snapshot_folder(root, run_date)}/_attempts"
    attempt = len(filesystem.list_names(spark, attempts_dir)) + 1
    filesystem.write_text(
        spark, f"{attempts_dir}/{attempt}", spark.sparkContext.applicationId
    )
    return attempt


def backfill(
    spark: SparkSession,
    root: str,
    manifest: Manifest | str = FORUM_MANIFEST,
    options: IngestOptions = DEFAULT_OPTIONS,
    max_concurrent_dates: int = 3,
) -> list[TableOutcome]:
    """Ingest every run date found under ``raw/`` into its own snapshot.

    A rejected export fails its table and cancels the remaining tables for that date; their existing
    output is left unchanged. Dates are independent, so several run concurrently.
    """
    manifest = _resolve_manifest(spark, manifest)

    def load_date(run_date: date) -> list[TableOutcome]:
        outcomes: list[TableOutcome] = []
        try:
            for commit in ingest_tables(spark, manifest, root, run_date, options):
                outcomes.append(
                    TableOutcome(run_date, commit.table_name, LOADED, commit.row_count)
                )
        except IngestError as error:
            log.error("%s", error)
            failed, *cancelled = manifest[len(outcomes) :]
            outcomes.append(TableOutcome(run_date, failed.table_name, FAILED))
            outcomes += [
                TableOutcome(run_date, spec.table_name, CANCELLED) for spec in cancelled
            ]
        return outcomes

    outcomes_per_date = run_concurrent_actions(
        spark, load_date, raw_files.find_run_dates(spark, root), max_concurrent_dates
    )
    return [outcome for outcomes in outcomes_per_date for outcome in outcomes]

"""Onboard an export that has no manifest, producing a profiled snapshot and its reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions import xml
from threadmill.ingest import inference, parsing
from threadmill.ingest.table import IngestOptions, ingest_tables
from threadmill.operators import summaries
from threadmill.operators.frames import union_all, union_labelled
from threadmill.reports.publishing import publish_reports
from threadmill.sources import layout, raw_files
from threadmill.sources.documents import Documents, read_documents
from threadmill.sources.manifest import Manifest, TableSpec, save_manifest
from threadmill.sources.tables import read_table, create_small_dataframe, write_table

_INGEST_OPTIONS = IngestOptions(
    require_complete=False, free_layout=True, empty_is_null=True
)

_PROFILE_SCHEMA = (
    "source_name string, attribute string, data_type string, count bigint, null_count bigint, mean double, "
    "stddev double, min_number double, max_number double, min_text string, max_text string, total_length bigint"
)


def onboard_export(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """Infer a manifest for a run date's documents, ingest them, publish reports and return a profile.

    Sources are discovered under ``raw/<run_date>/`` and may have any layout. Malformed documents
    are quarantined in full and excluded from type inference. The manifest is saved as
    ``manifests/<run_date>.json``. The profile has one row per attribute, computed from the stored tables.
    """
    manifest: Manifest = ()
    if sources := raw_files.find_sources(spark, root, run_date):
        documents = read_documents(spark, sources)
        manifest = inference.draft_manifest(inference.infer_fields(documents.rows))
        save_manifest(spark, manifest, layout.inferred_manifest(root, run_date))
        list(
            ingest_tables(
                spark, manifest, root, run_date, _INGEST_OPTIONS, documents=documents
            )
        )
        _quarantine_sources_without_table(documents, manifest, root, run_date)
        publish_reports(spark, root, run_date, partial=True)

    profiles = [
        _profile_table(spark, spec, layout.snapshot_folder(root, run_date))
        for spec in manifest
    ]
    return union_all([create_small_dataframe(spark, [], _PROFILE_SCHEMA), *profiles])


def _quarantine_sources_without_table(
    documents: Documents, manifest: Manifest, root: str, run_date: date
) -> None:
    malformed_sources = (
        documents.verdicts.filter("not well_formed")
        .select("source_name")
        .distinct()
        .collect()
    )
    for name in {row.source_name for row in malformed_sources} - {
        spec.source_name for spec in manifest
    }:
        rejected = parsing.mark_malformed(documents.of_source(name).rejected)
        write_table(rejected, layout.quarantine_partition(root, run_date, name))


def _profile_table(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    df = read_table(spark, folder, spec.table_name)
    profile = summaries.summarize_columns(
        df, summaries.description_by_type
    ).withColumnRenamed("column_name", "attribute")
    attributes = {
        name: field.name.removeprefix(xml.ATTRIBUTE_PREFIX)
        for name, field in spec.fields_by_column.items()
    }
    return union_labelled(
        {spec.source_name: profile.replace(attributes, subset="attribute")},
        "source_name",
    )

"""Publishing tables to a dated snapshot, with commit records that tell readers a table is complete.

A table is written to a staging folder and moved into place when it is complete, so a failed write
never affects the previous version. The commit record is written last; only then is the table committed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from threadmill.operators.frames import observe_metrics
from threadmill.sources import filesystem, layout

# Stored inside the table's folder, where Parquet readers ignore it.
_COMMIT_RECORD_FILE = "_receipt.json"

# Stored alongside the tables: one empty marker file per table that requires a commit record.
_STAGED_TABLES_REGISTRY = "_staged_tables"


@dataclass(frozen=True)
class CommitRecord:
    """Statistics for one load. Storing it with a table marks the table as committed."""

    table_name: str
    row_count: int
    bad_lines: int = 0
    attempt: int = 1


class StagingArea:
    """Context manager for a temporary staging folder. Unpublished output is deleted on exit."""

    def __init__(self, spark: SparkSession, root: str, run_date: date) -> None:
        self.spark = spark
        self.root = root
        self.run_date = run_date
        self._run = uuid.uuid4().hex
        self._folder = layout.staging_folder(root, self._run)

    def __enter__(self) -> StagingArea:
        filesystem.make_folder(self.spark, self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        filesystem.remove(self.spark, self._folder)

    def write(self, rows: DataFrame, path: str, **metrics: Column) -> dict[str, int]:
        """Stage rows for a target path in the data lake. Return the row count as ``rows``, plus ``metrics``."""
        rows, observation = observe_metrics(rows, rows=count("*"), **metrics)
        rows.write.parquet(self._staged(path))
        return observation.get

    def publish(
        self, commit_record: CommitRecord, schema: StructType, *sidecar_paths: str
    ) -> None:
        """Move a staged table and its sidecar outputs into place, then write the commit record.

        Existing output is backed up, not deleted. Non-nullable fields of ``schema`` are the required columns.
        """
        folder = layout.snapshot_folder(self.root, self.run_date)
        table_path = layout.snapshot_table(
            self.root, self.run_date, commit_record.table_name
        )
        filesystem.write_text(
            self.spark,
            f"{folder}/{_STAGED_TABLES_REGISTRY}/{commit_record.table_name}",
            "",
        )
        # Folder moves are not atomic on object stores, so the old commit record must be moved first.
        self._set_aside(
            f"{table_path}/{_COMMIT_RECORD_FILE}",
            f"{commit_record.table_name}{_COMMIT_RECORD_FILE}",
        )
        for path in (*sidecar_paths, table_path):
            self._set_aside(path)
            filesystem.move(self.spark, self._staged(path), path)
        payload = asdict(commit_record) | {"schema": schema.jsonValue()}
        filesystem.write_text(
            self.spark, f"{table_path}/{_COMMIT_RECORD_FILE}", json.dumps(payload)
        )

    def _staged(self, path: str) -> str:
        return self._folder + path.removeprefix(self.root)

    def _set_aside(self, path: str, backup_name: str = "") -> None:
        if filesystem.exists(self.spark, path):
            relative_path = (
                f"/{backup_name}" if backup_name else path.removeprefix(self.root)
            )
            filesystem.move(
                self.spark,
                path,
                layout.backup_folder(self.root, self._run) + relative_path,
            )


def list_staged_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the tables in a snapshot folder that require a commit record to count as committed."""
    return filesystem.list_names(spark, f"{folder}/{_STAGED_TABLES_REGISTRY}")


def read_commit_record(spark: SparkSession, table_path: str) -> CommitRecord | None:
    """Return a table's commit record, or ``None`` if the record is missing or partially written."""
    payload = _read_json(spark, f"{table_path}/{_COMMIT_RECORD_FILE}")
    return (
        CommitRecord(
            **{name: value for name, value in payload.items() if name != "schema"}
        )
        if payload
        else None
    )


def read_schema(spark: SparkSession, table_path: str) -> StructType | None:
    """Return the schema that a committed table was published with."""
    schema = _read_json(spark, f"{table_path}/{_COMMIT_RECORD_FILE}").get("schema")
    return StructType.fromJson(schema) if schema else None


def _read_json(spark: SparkSession, path: str) -> dict:
    try:
        return (
            json.loads(filesystem.read_text(spark, path))
            if filesystem.exists(spark, path)
            else {}
        )
    except json.JSONDecodeError:
        return {}

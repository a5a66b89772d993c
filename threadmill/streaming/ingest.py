"""Streaming ingestion: raw lines are parsed into typed tables, or quarantined, as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_distinct, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions.values import literal
from threadmill.ingest import parsing
from threadmill.operators.frames import (
    observe_metrics,
    persisted,
    union_all,
    union_labelled,
)
from threadmill.session import run_concurrent_actions
from threadmill.sources import filesystem
from threadmill.sources.line_archive import LINE_SCHEMA, filter_by_manifest
from threadmill.sources.manifest import FORUM_MANIFEST, Manifest, TableSpec
from threadmill.sources.replacing import publish_with_backup, staged_beside
from threadmill.sources.tables import read_or_empty
from threadmill.streaming.live_table import StreamingTable


class StreamingIngest(StreamingTable):
    """Typed tables partitioned by run date, from a stream of ``(line_id, run_date, source_name, line)``.

    Each batch writes its own partition under each run date. A batch replayed after a failure
    replaces only those partitions, which gives exactly-once output without any state. A batch is
    visible to readers only after all its tables are written and the checkpoint records the commit.
    """

    feed_schema = LINE_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, manifest: Manifest = FORUM_MANIFEST
    ) -> None:
        super().__init__(spark, folder)
        self.manifest = manifest
        self._set_aside_path = f"{folder}/set_aside"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def _classify(self, batch_df: DataFrame) -> DataFrame:
        # Drop the raw text of valid lines; only their parsed attributes are needed downstream.
        rejected_text = when(~parsing.is_valid(), col("line"))
        return parsing.classify_sources(batch_df, self.manifest).withColumn(
            "line", rejected_text
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_partitions(output: tuple[str, DataFrame]) -> None:
            path, df = output
            with staged_beside(self.spark, path) as staging_path:
                df.write.partitionBy("run_date").parquet(staging_path)
                for name in filesystem.list_names(self.spark, staging_path):
                    if name.startswith("run_date="):
                        publish_with_backup(
                            self.spark,
                            f"{staging_path}/{name}",
                            f"{path}/{name}/batch_id={batch_id}",
                        )

        with persisted(self._classify(batch_df)) as lines:
            # Collect the sources that have valid rows in the same pass that writes the rejected lines.
            valid_source = when(parsing.is_valid(), col("source_name"))
            observed_df, observation = observe_metrics(
                lines.drop("attributes"), sources=collect_set(valid_source)
            )
            write_partitions(
                (self._set_aside_path, observed_df.filter(~parsing.is_valid()))
            )

            valid_df = lines.filter(parsing.is_valid())
            sources_with_rows = observation.get["sources"]
            outputs = {
                self._path_of(spec): filter_by_manifest(valid_df, [spec]).selectExpr(
                    *parsing.table_columns(spec), "run_date"
                )
                for spec in self.manifest
                if spec.source_name in sources_with_rows
            }
            run_concurrent_actions(
                lines.sparkSession, write_partitions, outputs.items()
            )

    def table(self, spec: TableSpec, last_batch: int | None = None) -> DataFrame:
        """Read one table with its ``run_date`` column, up to ``last_batch`` (default: the last committed batch)."""
        return self._open(self._path_of(spec), spec.table_schema.toDDL(), last_batch)

    def quarantine(self) -> DataFrame:
        """Return the invalid lines so far, each with its rejection ``reason``."""
        return (
            self._set_aside()
            .filter(parsing.is_invalid())
            .withColumnRenamed("kind", "reason")
        )

    def read(self) -> DataFrame:
        """Return ``(run_date, table_name, row_count, distinct_ids, bad_lines)`` per file, counted from storage."""
        columns = [
            "run_date",
            col("id").cast("string"),
            lit(parsing.VALID).alias("kind"),
        ]
        last_batch = self.last_finished_batch()
        ids_by_table = {
            spec.table_name: self.table(spec, last_batch).select(*columns)
            for spec in self.manifest
        }
        table_name = parsing.by_source(
            self.manifest, lambda spec: literal(spec.table_name)
        )
        rejected_df = self._set_aside(last_batch).select(
            table_name.alias("table_name"), "run_date", "kind"
        )
        return (
            union_all([union_labelled(ids_by_table), rejected_df])
            .groupBy("run_date", "table_name")
            .agg(
                count_if(parsing.is_valid()).alias("row_count"),
                count_distinct("id").alias("distinct_ids"),
                count_if(parsing.is_invalid()).alias("bad_lines"),
            )
        )

    def _set_aside(self, last_batch: int | None = None) -> DataFrame:
        """Read invalid lines and header/footer lines. The latter are the only record of a file with no rows."""
        columns = "line_id bigint, source_name string, line string, kind string"
        return self._open(self._set_aside_path, columns, last_batch)

    def _path_of(self, spec: TableSpec) -> str:
        return f"{self.table_path}/{spec.table_name}.parquet"

    def _open(self, path: str, columns: str, last_batch: int | None) -> DataFrame:
        schema = f"{columns}, run_date date, batch_id bigint"
        is_committed = col("batch_id") <= (
            self.last_finished_batch() if last_batch is None else last_batch
        )
        return (
            read_or_empty(self.spark, path, schema)
            .filter(is_committed)
            .drop("batch_id")
        )

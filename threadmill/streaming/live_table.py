"""Base class for streaming jobs: storage folder, checkpointing and query execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from math import ceil
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from threadmill.session import session_settings
from threadmill.sources import filesystem
from threadmill.sources.workspace import generate_temp_path

# State is unbounded without a watermark, so keep it on disk in RocksDB with changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# By default the file source ignores files that are a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "36500d"

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Bounds on the target input size per state partition when replaying a table.
_MIN_PARTITION_BYTES = 2**18
_MAX_PARTITION_BYTES = 2**25


class StreamingTable(ABC):
    """A result table and the streaming query that maintains it, both stored under ``folder``.

    A new instance on the same folder resumes from the checkpoint. ``feed_schema`` defines
    the columns that the query needs from its input stream.
    """

    feed_schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"
        self.checkpoint_path = f"{folder}/checkpoint"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that updates the stored table from a streaming DataFrame."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""

    def last_finished_batch(self) -> int:
        """Return the ID of the last batch committed to the checkpoint, or -1 if there is none."""
        names = filesystem.list_names(self.spark, f"{self.checkpoint_path}/commits")
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def file_feed(self, path: str, **options: Any) -> DataFrame:
        """Read the Parquet files that land in a folder as a stream. ``options`` are passed to Spark's file source."""
        reader = self.spark.readStream.schema(self.feed_schema)
        return reader.options(maxFileAge=_UNLIMITED_FILE_AGE, **options).parquet(path)

    def start(
        self, stream_df: DataFrame, num_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``.

        The first start permanently fixes the number of state partitions: ``num_partitions`` if given,
        otherwise the session's number of shuffle partitions.
        """
        writer = self.writer(stream_df.select(*self.feed_schema.names))
        settings = STATE_STORE_SETTINGS | (
            {_PARTITIONS_SETTING: str(num_partitions)} if num_partitions else {}
        )
        with session_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(
        self, stream_df: DataFrame, num_partitions: int | None = None
    ) -> StreamingQuery:
        """Process everything that has arrived since the last run, and return the terminated query."""
        query = self.start(stream_df, num_partitions, availableNow=True)
        query.awaitTermination()
        return query

    def replay(self, path: str, num_batches: int = 3) -> DataFrame:
        """Backfill a new streaming table from a stored Parquet table, and return the result.

        The query stops after the first file and resumes from its checkpoint for the rest, so a
        replay also exercises recovery. Files are streamed in place, unless there are fewer than
        ``num_batches``, in which case the table is first copied into more. State is sized for this table.
        """
        if filesystem.exists(self.spark, self.checkpoint_path):
            raise FileExistsError(
                f"{self.folder} is already in use; a replay into it could count rows twice"
            )
        reader = self.spark.read.schema(self.feed_schema)
        source_df = reader.parquet(path)
        if len(source_df.inputFiles()) < num_batches:
            path = generate_temp_path(self.spark, "feed")
            source_df.write.option(
                "maxRecordsPerFile", ceil(source_df.count() / num_batches)
            ).parquet(path)
            source_df = reader.parquet(path)
        first_file, *other_files = sorted(source_df.inputFiles())

        num_partitions = _estimate_state_partitions(self.spark, path)
        self.catch_up(
            self.file_feed(path, pathGlobFilter=first_file.rpartition("/")[2]),
            num_partitions,
        )
        if other_files:
            files_per_batch = ceil(len(other_files) / max(num_batches - 1, 1))
            self.catch_up(
                self.file_feed(path, maxFilesPerTrigger=files_per_batch), num_partitions
            )
        return self.read()


def _estimate_state_partitions(spark: SparkSession, path: str) -> int:
    """Estimate the partition count from table size. Spark coalesces partitions for batch jobs, but not streams."""
    total_bytes = filesystem.total_bytes(spark, path)
    bytes_per_core = total_bytes / spark.sparkContext.defaultParallelism
    partition_bytes = min(
        max(bytes_per_core, _MIN_PARTITION_BYTES), _MAX_PARTITION_BYTES
    )
    return min(
        ceil(total_bytes / partition_bytes), int(spark.conf.get(_PARTITIONS_SETTING))
    )

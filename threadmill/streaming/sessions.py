"""Sessionization of a stream of comments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from threadmill.operators.frames import persisted, union_all
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.stored_tables import UpsertTable
from threadmill.streaming.copies import deduplicate_stream
from threadmill.streaming.live_table import StreamingTable
from threadmill.streaming.periods import build_time_range_filter

_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, comments bigint"
)


class CommentSessions(StreamingTable):
    """Comment sessions per user, split on inactivity longer than ``gap``. Includes open sessions.

    Spark's ``session_window`` emits a session only once a watermark has closed it, after which late
    comments are dropped. Here each batch is merged into its users' stored sessions instead,
    so a late comment can still extend a session or merge two. A batch reads only the sessions near
    the days that its comments cover.
    """

    feed_schema = FORUM_TABLES["comments"].schema_of("id", "user_id", "creation_date")

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, folder)
        # Sessions only grow, so the version with the latest session_end is the current one.
        self.table = UpsertTable(
            spark,
            self.table_path,
            _SCHEMA,
            ("user_id", "session_start"),
            ("session_end",),
        )
        self._gap = gap
        self._gap_micros = gap // timedelta(microseconds=1)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return deduplicate_stream(stream_df.dropna()).writeStream.foreachBatch(
            self._apply
        )

    def _apply(self, comments: DataFrame, batch_id: int) -> None:
        # Comments in the same gap-sized time bucket always share a session. Pre-aggregating them
        # caps each user at one row per bucket, however many comments that user writes.
        time_bucket = floor(unix_micros("creation_date") / self._gap_micros)
        new_sessions = comments.groupBy("user_id", time_bucket.alias("slot")).agg(
            F.min("creation_date").alias("session_start"),
            F.max("creation_date").alias("session_end"),
            count("*").alias("comments"),
        )
        with persisted(new_sessions):
            time_filter = build_time_range_filter(
                new_sessions, "session_start", "session_end", self._gap
            )
            stored = self.table.read(
                before_batch=batch_id,
                matching=new_sessions.select("user_id"),
                where=time_filter,
            )
            self.table.upsert(
                self._changes(union_all([new_sessions, stored])), batch_id
            )

    def _changes(self, sessions: DataFrame) -> DataFrame:
        """Merge new partial sessions (non-null ``slot``) with stored sessions, returning upserts and deletes."""
        user_window = Window.partitionBy("user_id").orderBy("session_start", "slot")
        max_prev_end = F.max(unix_micros("session_end")).over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            unix_micros("session_start") - max_prev_end > self._gap_micros, lit(True)
        )
        running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
        merged_window = Window.partitionBy("user_id", "merged_start")
        is_superseded = col("slot").isNull() & (
            col("session_start") != col("merged_start")
        )
        return (
            sessions.withColumn("opens", is_session_start)
            .withColumn(
                "merged_start",
                F.max(when(col("opens"), col("session_start"))).over(running_window),
            )
            .withColumns(
                {
                    "session_end": F.max("session_end").over(merged_window),
                    "comments": F.sum("comments").over(merged_window),
                    "grew": count("slot").over(merged_window) > 0,
                    "deleted": is_superseded,
                }
            )
            .filter((col("opens") & col("grew")) | col("deleted"))
            .select("user_id", "session_start", "session_end", "comments", "deleted")
        )

    def read(self) -> DataFrame:
        return self.table.read()

"""Streaming join of questions to the answers posted within a time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions.posts import is_answer, is_question
from threadmill.operators.frames import persisted
from threadmill.operators.skew import lookup_join
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.stored_tables import UpsertTable
from threadmill.streaming.live_table import StreamingTable
from threadmill.streaming.periods import build_time_range_filter

_SCHEMA = (
    "answer_id bigint, question_id bigint, asked_at timestamp, answered_at timestamp"
)


class PromptAnswers(StreamingTable):
    """Answers posted between 0 and ``max_delay`` after their question, regardless of arrival order.

    A stream-stream join would permanently fix how a question's answers are partitioned. Instead, each
    batch is joined to the stored posts in its time ranges with a skew-aware join, which detects the
    batch's hot keys and spreads them across all tasks. A pair is written by the batch that completes it.
    """

    feed_schema = FORUM_TABLES["posts"].schema_of(
        "id", "post_type_id", "parent_id", "creation_date"
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = timedelta(days=1)
    ) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, self.table_path, _SCHEMA, ["answer_id"])
        self._posts = UpsertTable(
            spark,
            f"{folder}/posts",
            self.feed_schema.toDDL(),
            ["id"],
            ["creation_date"],
        )
        self._within = max_delay

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.filter(is_question() | is_answer()).writeStream.foreachBatch(
            self._apply
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            time_filter = build_time_range_filter(
                batch_df, "creation_date", "creation_date", self._within
            )
            stored_df = self._posts.read(before_batch=batch_id, where=time_filter)
            posts = stored_df.withColumn("is_new", lit(False)).unionByName(
                batch_df.withColumn("is_new", lit(True))
            )
            self.table.upsert(self._new_pairs(posts), batch_id)
            self._posts.upsert(batch_df, batch_id)

    def _new_pairs(self, posts: DataFrame) -> DataFrame:
        questions = posts.filter(is_question()).selectExpr(
            "id question_id", "creation_date asked_at", "is_new just_asked"
        )
        answers = posts.filter(is_answer()).selectExpr(
            "id answer_id",
            "parent_id question_id",
            "creation_date answered_at",
            "is_new just_answered",
        )
        delay_micros = unix_micros("answered_at") - unix_micros("asked_at")
        pairs = lookup_join(answers, questions, "question_id").filter(
            "just_asked or just_answered"
        )
        pairs_in_window = pairs.filter(
            delay_micros.between(0, self._within // timedelta(microseconds=1))
        )
        return pairs_in_window.select(
            "answer_id", "question_id", "asked_at", "answered_at"
        )

    def read(self) -> DataFrame:
        return self.table.read()

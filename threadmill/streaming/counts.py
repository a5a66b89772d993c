"""Running totals, aggregated in Spark's state store. Each batch upserts the totals it changed."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode
from pyspark.sql.streaming import DataStreamWriter

from threadmill.functions.dates import utc_day, utc_month
from threadmill.functions.posts import (
    DOWN_VOTE,
    FAVORITE_VOTE,
    UP_VOTE,
    is_answer,
    is_question,
    is_vote,
    parse_tags,
)
from threadmill.operators.ranking import top_k_per_group
from threadmill.reports.tags import TOP_TAGS_LIMIT
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.stored_tables import UpsertTable
from threadmill.streaming.copies import deduplicate_stream
from threadmill.streaming.live_table import StreamingTable


class RunningTotals(StreamingTable):
    """A streaming aggregation by ``keys``, stored as a table with the given ``schema``."""

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, self.table_path, self.schema, self.keys)

    @abstractmethod
    def totals(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the input stream by ``keys``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.totals(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.table.upsert)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyPostCounts(RunningTotals):
    """Post, question and answer counts per UTC day, from a stream of posts."""

    feed_schema = FORUM_TABLES["posts"].schema_of("post_type_id", "creation_date")
    schema = "creation_date date, count bigint, questions bigint, answers bigint"
    keys = ("creation_date",)

    def totals(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(utc_day("creation_date").alias("creation_date")).agg(
            count("*").alias("count"),
            count_if(is_question()).alias("questions"),
            count_if(is_answer()).alias("answers"),
        )


class MonthlyTopTags(RunningTotals):
    """The ``k`` most used tags per month, from a stream of posts, optionally limited to a ``tags`` lookup table.

    Counts are stored for all tags, since late posts can move any of them into the ranking. The
    lookup table is applied at read time, so a newly added tag is ranked on its full history.
    """

    feed_schema = FORUM_TABLES["posts"].schema_of("creation_date", "tags")
    schema = "creation_date_month date, tag string, count bigint"
    keys = ("creation_date_month", "tag")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tags: DataFrame | None = None,
        k: int = TOP_TAGS_LIMIT,
    ) -> None:
        super().__init__(spark, folder)
        self.tags = tags
        self.k = k

    def totals(self, stream_df: DataFrame) -> DataFrame:
        month = utc_month("creation_date").alias("creation_date_month")
        return (
            stream_df.select(month, explode(parse_tags("tags")).alias("tag"))
            .groupBy(*self.keys)
            .count()
        )

    def read(self) -> DataFrame:
        known_tags = (
            None
            if self.tags is None
            else self.tags.select(col("tag_name").alias("tag"))
        )
        counts = self.table.read(matching=known_tags)
        ranking = top_k_per_group(
            counts, ["creation_date_month"], [desc("count"), "tag"], self.k
        )
        return ranking.select("creation_date_month", "position", "tag", "count")


class VoteTallies(RunningTotals):
    """Vote totals per post, from a stream that may redeliver a vote at any later time.

    Totals are partially aggregated within each task, so even a post with a third of the votes causes no skew.
    """

    feed_schema = FORUM_TABLES["votes"].schema_of(
        "id", "post_id", "vote_type_id", "creation_date"
    )
    schema = "post_id bigint, up_votes bigint, down_votes bigint, favorites bigint, score bigint, last_vote_date timestamp"
    keys = ("post_id",)

    def totals(self, stream_df: DataFrame) -> DataFrame:
        up_votes = count_if(is_vote(UP_VOTE))
        down_votes = count_if(is_vote(DOWN_VOTE))
        return (
            deduplicate_stream(stream_df)
            .groupBy("post_id")
            .agg(
                up_votes.alias("up_votes"),
                down_votes.alias("down_votes"),
                count_if(is_vote(FAVORITE_VOTE)).alias("favorites"),
                (up_votes - down_votes).alias("score"),
                F.max("creation_date").alias("last_vote_date"),
            )
        )

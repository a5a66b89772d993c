"""Plans that replay a stored table through a streaming job in micro-batches, with a restart partway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.sources.line_archive import archive_path
from threadmill.sources.tables import read_table, table_path
from threadmill.sources.workspace import generate_temp_path
from threadmill.streaming.answers import PromptAnswers
from threadmill.streaming.counts import DailyPostCounts, MonthlyTopTags, VoteTallies
from threadmill.streaming.ingest import StreamingIngest
from threadmill.streaming.revisions import CurrentRevisions
from threadmill.streaming.sessions import CommentSessions


def stream_ingest_dump(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Ingest a stream of raw lines into typed tables and count the stored rows per file."""
    job = StreamingIngest(spark, store or generate_temp_path(spark, "live-ingest"))
    return job.replay(archive_path(data_dir))


def stream_posts_per_day(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Maintain daily post counts from a stream of posts."""
    job = DailyPostCounts(spark, store or generate_temp_path(spark, "live-posts"))
    return job.replay(table_path(spark, data_dir, "posts"))


def stream_top_tags_per_month(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Maintain monthly tag rankings from a stream of posts, limited to tags in the tags table."""
    tags = read_table(spark, data_dir, "tags")
    job = MonthlyTopTags(spark, store or generate_temp_path(spark, "live-tags"), tags)
    return job.replay(table_path(spark, data_dir, "posts"))


def stream_vote_tallies(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Maintain vote totals per post from a stream with at-least-once delivery."""
    job = VoteTallies(spark, store or generate_temp_path(spark, "live-votes"))
    return job.replay(table_path(spark, data_dir, "votes"))


def stream_answers_within_day(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Join a stream of questions to the answers they receive within 24 hours."""
    job = PromptAnswers(spark, store or generate_temp_path(spark, "live-answers"))
    return job.replay(table_path(spark, data_dir, "posts"))


def stream_current_revisions(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Upsert a stream of edits into a table of each post's current title, body and tags."""
    job = CurrentRevisions(spark, store or generate_temp_path(spark, "live-revisions"))
    return job.replay(table_path(spark, data_dir, "post_history"))


def stream_comment_sessions(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Sessionize a stream of comments by user."""
    job = CommentSessions(spark, store or generate_temp_path(spark, "live-sessions"))
    return job.replay(table_path(spark, data_dir, "comments"))

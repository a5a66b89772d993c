"""Plans that track changes over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadmill.history import events, exports
from threadmill.plans import PERIOD_START, PREVIOUS_RUN_DATE, RUN_DATE
from threadmill.sources.lines import open_lines
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.tables import read_table
from threadmill.sources.workspace import generate_temp_path

_PROFILE_COLUMNS = ("display_name", "location", "reputation")


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old: date = PREVIOUS_RUN_DATE,
    new: date = RUN_DATE,
) -> DataFrame:
    """List the rows added, removed or changed between two full exports."""
    return exports.diff_exports(open_lines(spark, data_dir, old, new), old, new)


def merge_post_snapshots(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Upsert all exports sequentially into a current posts table with soft deletes."""
    lines = open_lines(spark, data_dir)
    path = store or generate_temp_path(spark, "current-posts")
    return exports.merge_exports(lines, FORUM_TABLES["posts"], path)


def user_profile_versions(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Build the version history of users' names, locations and reputations from all exports."""
    lines = open_lines(spark, data_dir)
    path = store or generate_temp_path(spark, "user-profiles")
    versions = exports.track_versions(
        lines, FORUM_TABLES["users"], _PROFILE_COLUMNS, path
    )
    return versions.withColumnRenamed("id", "user_id")


def posts_as_of_date(
    spark: SparkSession, data_dir: str, *, day: date = PERIOD_START
) -> DataFrame:
    """Reconstruct each post's title, body and tags as of the start of ``day``."""
    return events.posts_as_of(read_table(spark, data_dir, "post_history"), day)


def tag_edit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which tags editors add to and remove from posts."""
    return events.tag_edit_changes(read_table(spark, data_dir, "post_history"))


def post_score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's daily score history from its votes."""
    return events.score_timeline(read_table(spark, data_dir, "votes"))


def closings_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count post closures by year and reason, and how many were followed by a reopening."""
    return events.closings_by_reason(read_table(spark, data_dir, "post_history"))

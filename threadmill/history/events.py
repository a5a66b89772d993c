"""Reconstruct historical state from a snapshot's edit history and votes. All results include deleted posts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    max_by,
    struct,
    when,
)

from threadmill.functions.dates import start_of_day, utc_day, utc_year
from threadmill.functions.posts import (
    DOWN_VOTE,
    HISTORY_TYPES,
    POST_CLOSED,
    POST_REOPENED,
    UP_VOTE,
    is_vote,
    revises,
    parse_distinct_tags,
)
from threadmill.operators.sequences import find_value_changes
from threadmill.operators.skew import find_hot_keys, lookup_join


def posts_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each post's title, body, tags and revision count as of the start of a UTC day.

    Each field takes the text of its latest revision, even if that text is null. The highest id breaks ties.
    """
    revisions = history.filter(
        revises(*HISTORY_TYPES) & (col("creation_date") < start_of_day(as_of_date))
    )
    sort_key = struct("creation_date", "id")
    latest_texts = revisions.groupBy("post_id").agg(
        *(
            max_by("text", when(revises(field), sort_key)).alias(field)
            for field in HISTORY_TYPES
        ),
        F.max("creation_date").alias("last_revised"),
    )
    # Count separately: a distinct count in the aggregation above would also shuffle every old revision's text.
    counts = revisions.groupBy("post_id").agg(
        count_distinct("revision_guid").alias("revisions")
    )
    return latest_texts.join(counts, "post_id").select(
        "post_id", *HISTORY_TYPES, "revisions", "last_revised"
    )


def tag_edit_changes(history: DataFrame) -> DataFrame:
    """Count the edits that added or removed each tag, and the posts affected, as ``(tag, added, removed, posts)``."""
    versions = (
        history.filter(revises("tags"))
        .select("post_id", "creation_date", "id", "text")
        .dropna()
    )
    edits = find_value_changes(
        versions, "post_id", ["creation_date", "id"], "text"
    ).select(
        "post_id",
        parse_distinct_tags("previous").alias("before"),
        parse_distinct_tags("text").alias("after"),
    )
    changed_tags = concat(
        array_except("after", "before"), array_except("before", "after")
    )
    is_added = array_contains("after", col("tag"))
    return (
        edits.withColumn("tag", explode(changed_tags))
        .groupBy("tag")
        .agg(
            count_if(is_added).alias("added"),
            count_if(~is_added).alias("removed"),
            count_distinct("post_id").alias("posts"),
        )
    )


def score_timeline(votes: DataFrame) -> DataFrame:
    """Return deduplicated up and down vote counts and the ``running_score`` for each post and day with votes.

    Votes are aggregated by day before the running sum, so even the most voted post has only one row per day.
    """
    daily_votes = (
        votes.filter(is_vote(UP_VOTE, DOWN_VOTE) & col("creation_date").isNotNull())
        .select(
            "id", "post_id", "vote_type_id", utc_day("creation_date").alias("vote_date")
        )
        .distinct()
        .groupBy("post_id", "vote_date")
        .agg(
            count_if(is_vote(UP_VOTE)).alias("up_votes"),
            count_if(is_vote(DOWN_VOTE)).alias("down_votes"),
        )
    )
    window = (
        Window.partitionBy("post_id")
        .orderBy("vote_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_votes.withColumn(
        "running_score", F.sum(col("up_votes") - col("down_votes")).over(window)
    )


def closings_by_reason(history: DataFrame) -> DataFrame:
    """Count post closings by year and reason, as ``(closing_year, reason, closings, reopened)``.

    The reason is the code in the close event's comment. A closing counts as reopened if the post
    was reopened at any later time.
    """
    event_type = col("post_history_type_id")
    closings = history.filter(event_type == POST_CLOSED).select(
        "id", "post_id", "creation_date", "comment"
    )
    reopenings = (
        history.filter(event_type == POST_REOPENED)
        .groupBy("post_id")
        .agg(F.max("creation_date").alias("last"))
    )
    return (
        lookup_join(
            closings.distinct(),
            reopenings,
            "post_id",
            "left",
            find_hot_keys(closings, "post_id"),
        )
        .groupBy(
            utc_year("creation_date").alias("closing_year"),
            col("comment").alias("reason"),
        )
        .agg(
            count("*").alias("closings"),
            count_if(col("last") > col("creation_date")).alias("reopened"),
        )
    )

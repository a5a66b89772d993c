"""Question reports: rankings, acceptance, backlog, threads and bounties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    unix_date,
    when,
)

from threadmill.functions.dates import utc_day, utc_month, utc_year
from threadmill.functions.posts import BOUNTY_OFFER, is_answer, is_question, is_vote
from threadmill.operators.frames import union_all
from threadmill.operators.skew import find_hot_keys, hot_keys_of, lookup_join
from threadmill.sources.workspace import materialize_and_measure

BOUNTY_WINDOW_DAYS = 7

# A question's answers are split into sorted runs, each with a single score and at most 2 ** _RUN_BITS ids.
_RUN_BITS = 16


def rank_questions(posts: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the first ``k`` questions by ``order_by``, then ascending id. Each task keeps only its local top ``k``."""
    return posts.filter(is_question()).orderBy(order_by, "id").limit(k)


def get_top_scored(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` questions with the highest stored score."""
    return rank_questions(posts, desc("score"), k).select(
        "id", "title", "score", "tags"
    )


def get_lowest_scored(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` questions with the lowest stored score."""
    return rank_questions(posts, asc("score"), k).select("id", "title", "score")


def get_most_viewed(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` questions with the highest view count, with nulls last."""
    return rank_questions(posts, desc("view_count"), k).select(
        "id", "title", "view_count", "tags"
    )


def get_most_commented(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` questions with the highest stored comment count, with nulls last."""
    return rank_questions(posts, desc("comment_count"), k).select(
        "id", "title", "comment_count", "tags"
    )


def count_questions_by_acceptance(posts: DataFrame) -> DataFrame:
    """Return one row counting questions with and without an accepted answer, even if that answer no longer exists."""
    accepted_count = count("accepted_answer_id")
    return posts.filter(is_question()).agg(
        (count("*") - accepted_count).alias("without_accepted"),
        accepted_count.alias("with_accepted"),
        count("*").alias("questions"),
    )


def get_first_answer_times(posts: DataFrame) -> DataFrame:
    """Return the earliest answer timestamp for each answered post as ``(id, answered_at)``."""
    answers = posts.filter(is_answer())
    return answers.groupBy(col("parent_id").alias("id")).agg(
        F.min("creation_date").alias("answered_at")
    )


def compute_unanswered_backlog(posts: DataFrame) -> DataFrame:
    """Count open, unanswered questions at each month end as ``(month, asked, answered, closed, backlog)``.

    A question leaves the backlog when it is first answered or closed, whichever is earlier, but
    never before its creation date. Months with no events are omitted. The running sum processes
    only one row per calendar month, regardless of the number of posts.
    """
    resolved_at = least("answered_at", "closed_date")
    resolution = when(resolved_at == col("answered_at"), "answered").when(
        resolved_at.isNotNull(), "closed"
    )
    events = array(
        struct(lit("asked").alias("move"), col("creation_date").alias("time")),
        struct(
            resolution.alias("move"),
            greatest(resolved_at, "creation_date").alias("time"),
        ),
    )
    net_change = col("asked") - col("answered") - col("closed")
    return (
        posts.filter(is_question())
        .join(get_first_answer_times(posts), "id", "left")
        .select(inline(events))
        .dropna()
        .groupBy(utc_month("time").alias("month"))
        .agg(
            *(
                count_if(col("move") == event).alias(event)
                for event in ("asked", "answered", "closed")
            )
        )
        .withColumn("backlog", F.sum(net_change).over(Window.orderBy("month")))
    )


def summarize_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate each thread (a question, its answers and the comments on either) into one row.

    ``answer_ids`` is sorted by descending score. ``participants`` counts distinct non-null user ids.
    Orphaned answers and comments are excluded.
    """
    thread_posts = posts.filter(is_question() | is_answer()).select(
        col("id").alias("post_id"),
        when(is_question(), col("id")).otherwise(col("parent_id")).alias("question_id"),
        col("owner_user_id").alias("user_id"),
        "creation_date",
    )
    thread_comments = lookup_join(
        comments.select("id", "post_id", "user_id", "creation_date").distinct(),
        thread_posts.select("post_id", "question_id"),
        "post_id",
        hot_keys=find_hot_keys(comments, "post_id"),
    )
    activity = (
        union_all([thread_posts, thread_comments.withColumnRenamed("id", "comment_id")])
        .groupBy("question_id")
        .agg(
            count("comment_id").alias("comments"),
            count_distinct("user_id").alias("participants"),
            F.max("creation_date").alias("last_activity"),
        )
    )

    answers = posts.filter(is_answer()).select(
        col("parent_id").alias("question_id"), "id", "score"
    )
    answer_lookup = answers.select(
        "question_id",
        col("id").alias("accepted_answer_id"),
        lit(True).alias("has_accepted"),
    )
    return (
        posts.filter(is_question())
        .withColumnRenamed("id", "question_id")
        .join(answer_lookup, ["question_id", "accepted_answer_id"], "left")
        .join(activity, "question_id")
        .join(_collect_sorted_answer_ids(answers), "question_id", "left")
        .select(
            "question_id",
            "title",
            utc_year("creation_date").alias("creation_year"),
            coalesce("answer_ids", array()).alias("answer_ids"),
            isnotnull("has_accepted").alias("has_accepted"),
            "comments",
            "participants",
            "last_activity",
        )
    )


def _collect_sorted_answer_ids(answers: DataFrame) -> DataFrame:
    """Collect each question's answer ids, sorted by descending score, then ascending id.

    Each question's array must be built in a single task. Runs are sorted in parallel first,
    so that task only has to order and concatenate them.
    """
    sort_key = (-col("score").cast("bigint")).alias("rank")
    id_bucket = shiftright("id", _RUN_BITS).alias("stretch")
    runs = answers.groupBy("question_id", sort_key, id_bucket).agg(
        sort_array(collect_list("id")).alias("ids")
    )
    ordered_runs = sort_array(collect_list(struct("rank", "stretch", "ids")))
    return runs.groupBy("question_id").agg(
        flatten(ordered_runs["ids"]).alias("answer_ids")
    )


def compute_bounty_outcomes(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """For each dated bounty offer, count answers posted before the offer day and in the week starting that day.

    To avoid joining offers to individual answers, both are aggregated by post and day. Window sums
    then give the two counts, so each window partition has at most one row per calendar day.
    """
    offers, metrics = materialize_and_measure(
        votes.filter(is_vote(BOUNTY_OFFER) & col("creation_date").isNotNull())
        .select(
            col("id").alias("vote_id"),
            "post_id",
            utc_day("creation_date").alias("day"),
            "bounty_amount",
        )
        .distinct(),
        hot_posts=hot_keys_of("post_id"),
    )
    answers = posts.filter(is_answer() & col("parent_id").isNotNull()).select(
        col("parent_id").alias("post_id"),
        utc_day("creation_date").alias("day"),
        col("id").alias("answer_id"),
    )
    post_window = Window.partitionBy("post_id").orderBy(unix_date("day"))
    offer_days = (
        union_all([answers, offers.select("post_id", "day", "vote_id")])
        .groupBy("post_id", "day")
        .agg(count("answer_id").alias("answers"), count("vote_id").alias("offers"))
        .withColumns(
            {
                "answers_before": F.sum("answers").over(post_window) - col("answers"),
                "new_answers": F.sum("answers").over(
                    post_window.rangeBetween(0, BOUNTY_WINDOW_DAYS - 1)
                ),
            }
        )
        .filter(col("offers") > 0)
    )
    return lookup_join(
        offers, offer_days, ["post_id", "day"], hot_keys=metrics["hot_posts"]
    ).select(
        "vote_id",
        "post_id",
        col("day").alias("offered_on"),
        "bounty_amount",
        "answers_before",
        "new_answers",
    )

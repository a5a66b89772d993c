"""Question metrics per tag: trends, views and answers.

Unlike the usage counts in :mod:`threadmill.reports.tags`, these reports use only the tags on
questions, and ignore duplicate and empty tags within a question.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from threadmill.functions.dates import utc_year, whole_seconds_between
from threadmill.functions.posts import is_answer, is_question, parse_distinct_tags
from threadmill.operators.quantiles import compute_medians
from threadmill.operators.ranking import top_k_per_group
from threadmill.operators.skew import lookup_join
from threadmill.reports.questions import get_first_answer_times
from threadmill.sources.workspace import materialize

VIEW_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _filter_tagged_questions(posts: DataFrame) -> DataFrame:
    return posts.filter(is_question() & col("tags").isNotNull())


def _explode_tags() -> Column:
    return explode(parse_distinct_tags("tags")).alias("tag")


def compute_tag_year_trends(posts: DataFrame) -> DataFrame:
    """Compute each tag's yearly question count, share of all that year's questions, rank and year-over-year change.

    Tied tags share a rank. For ``change``, a tag unused in the previous calendar year has a baseline of 0.
    """
    # Every question is also counted under a null tag, which gives the year's total in the same scan.
    tags_and_total = array_append(
        coalesce(parse_distinct_tags("tags"), array()), lit(None).cast("string")
    )
    counts = materialize(
        posts.filter(is_question())
        .select(
            utc_year("creation_date").alias("creation_year"),
            explode(tags_and_total).alias("tag"),
        )
        .groupBy("creation_year", "tag")
        .agg(count("*").alias("questions"))
    )

    # Derive ranks from a histogram of the counts. A year with n tag uses has at most sqrt(2n)
    # distinct counts, so its window partition stays small regardless of tag cardinality.
    year_window = Window.partitionBy("creation_year")
    ranks = (
        counts.groupBy("creation_year", "questions")
        .agg(count("tag").alias("tied"))
        .select(
            "creation_year",
            "questions",
            (col("questions") / F.max("questions").over(year_window)).alias("share"),
            (
                F.sum("tied").over(year_window.orderBy(desc("questions")))
                - col("tied")
                + 1
            )
            .cast("int")
            .alias("year_rank"),
        )
    )
    prev_year_window = (
        Window.partitionBy("tag").orderBy("creation_year").rangeBetween(-1, -1)
    )
    return (
        counts.withColumn(
            "change",
            col("questions") - zeroifnull(F.sum("questions").over(prev_year_window)),
        )
        .join(ranks, ["creation_year", "questions"])
        .filter(col("tag").isNotNull())
        .select("creation_year", "tag", "questions", "share", "year_rank", "change")
    )


def compute_tag_answer_metrics(posts: DataFrame) -> DataFrame:
    """Compute answered, accepted and closed question counts and the exact median wait time per tag.

    Wait time is the number of whole seconds from a question to its earliest answer. It is clamped
    to zero when the answer predates the question, which happens in merged threads.
    """
    wait_seconds = whole_seconds_between("creation_date", "answered_at")
    wait_histogram = materialize(
        _filter_tagged_questions(posts)
        .join(get_first_answer_times(posts), "id", "left")
        .select(
            _explode_tags(),
            when(wait_seconds < 0, 0).otherwise(wait_seconds).alias("wait"),
            "accepted_answer_id",
            "closed_date",
        )
        .groupBy("tag", "wait")
        .agg(
            count("*").alias("count"),
            count("accepted_answer_id").alias("accepted"),
            count("closed_date").alias("closed"),
        )
    )
    totals = wait_histogram.groupBy("tag").agg(
        F.sum("count").alias("questions"),
        F.sum(when(col("wait").isNotNull(), col("count")).otherwise(0)).alias(
            "answered"
        ),
        F.sum("accepted").alias("accepted"),
        F.sum("closed").alias("closed"),
    )
    return totals.join(
        compute_medians(wait_histogram, "tag", "wait", "median_wait_seconds"),
        "tag",
        "left",
    )


def get_top_questions_per_tag(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-scored questions per tag, breaking ties by ascending id."""
    questions = _filter_tagged_questions(posts).select(
        _explode_tags(), col("id").alias("question_id"), "title", "score"
    )
    top_questions = top_k_per_group(
        questions, ["tag"], [desc("score"), "question_id"], k
    )
    return top_questions.select("tag", "position", "question_id", "title", "score")


def get_answers_by_tag(posts: DataFrame, answers: DataFrame) -> DataFrame:
    """Return ``(tag, user_id, score, accepted)`` per answer and question tag, excluding answers with no owner."""
    answers_with_owner = answers.filter(
        is_answer() & col("owner_user_id").isNotNull()
    ).select("id", "parent_id", col("owner_user_id").alias("user_id"), "score")
    questions = _filter_tagged_questions(posts).select(
        col("id").alias("parent_id"), "tags", "accepted_answer_id"
    )
    is_accepted = col("id").eqNullSafe(col("accepted_answer_id")).alias("accepted")
    return lookup_join(answers_with_owner, questions, "parent_id").select(
        _explode_tags(), "user_id", "score", is_accepted
    )


def get_top_answerers_per_tag(
    posts: DataFrame, users: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` users with the highest total answer score per tag, breaking ties by ascending user id."""
    totals = (
        get_answers_by_tag(posts, posts)
        .groupBy("tag", "user_id")
        .agg(
            count("*").alias("answers"),
            F.sum("score").alias("total_score"),
            count_if("accepted").alias("accepted"),
        )
    )
    return (
        top_k_per_group(totals, ["tag"], [desc("total_score"), "user_id"], k)
        .join(
            users.select(col("id").alias("user_id"), "display_name"), "user_id", "left"
        )
        .select(
            "tag",
            "position",
            "user_id",
            "display_name",
            "answers",
            "total_score",
            "accepted",
        )
    )


def estimate_view_quantiles_per_tag(
    posts: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Count each tag's questions with a non-null view count and estimate their p50, p90 and p99 views.

    Each quantile is an observed value for the tag, with a relative rank error of at most ``rank_error``.
    Tasks shuffle one small quantile sketch per tag instead of the raw values.
    """
    tag_views = (
        _filter_tagged_questions(posts)
        .filter(col("view_count").isNotNull())
        .select(_explode_tags(), "view_count")
    )
    quantiles = percentile_approx(
        "view_count", list(VIEW_QUANTILES.values()), ceil(1 / rank_error)
    )
    return tag_views.groupBy("tag").agg(
        count("*").alias("questions"),
        *(quantiles[index].alias(name) for index, name in enumerate(VIEW_QUANTILES)),
    )

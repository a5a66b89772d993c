"""User reports: tenure, activity, retention and badges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from threadmill.functions.dates import (
    SECONDS_PER_DAY,
    month_number,
    utc_month,
    utc_year,
    whole_seconds_between,
)
from threadmill.functions.posts import BADGE_CLASSES, EDIT_TYPES, is_answer, is_question
from threadmill.operators.frames import union_all
from threadmill.operators.quantiles import nearest_rank, compute_order_statistics
from threadmill.operators.ranking import top_k_per_group
from threadmill.reports.questions import get_first_answer_times


def _tenure_seconds() -> Column:
    return whole_seconds_between("creation_date", "last_access_date")


def get_longest_tenure_users(users: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` users by ``time_on_forum_in_seconds`` (sign-up to last access), breaking ties by id."""
    with_tenure = users.withColumn("time_on_forum_in_seconds", _tenure_seconds())
    return with_tenure.orderBy(desc("time_on_forum_in_seconds"), "id").limit(k)


def summarize_tenure_by_signup_year(users: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 tenure per sign-up year.

    Also counts each year's users and those with a tenure of less than one day.
    """
    tenures = users.select(
        utc_year("creation_date").alias("signup_year"),
        _tenure_seconds().alias("seconds"),
    )
    totals = tenures.groupBy("signup_year").agg(
        count("*").alias("users"),
        count_if(col("seconds") < SECONDS_PER_DAY).alias("left_within_day"),
        avg("seconds").alias("mean_seconds"),
    )
    quantile_ranks = {
        "median_seconds": nearest_rank(1, 2),
        "p90_seconds": nearest_rank(9, 10),
    }
    frequencies = tenures.groupBy("signup_year", "seconds").count()
    return totals.join(
        compute_order_statistics(frequencies, "signup_year", "seconds", quantile_ranks),
        "signup_year",
        "left",
    )


def summarize_user_activity(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    history: DataFrame,
    badges: DataFrame,
) -> DataFrame:
    """Summarize posts, comments, edits and badges in one row per user, including inactive users.

    Duplicate comments, edits and badges count once, and a revision that changed several fields is
    one edit. The four tables are unioned and summed in a single aggregation, so the join has one
    row per user.
    """
    one = lit(1)
    timestamp_cols = [
        col("creation_date").alias("first_activity"),
        col("creation_date").alias("last_activity"),
    ]
    post_activity = posts.filter(is_question() | is_answer()).select(
        col("owner_user_id").alias("user_id"),
        is_question().cast("int").alias("questions"),
        is_answer().cast("int").alias("answers"),
        col("score").alias("post_score"),
        *timestamp_cols,
    )
    distinct_comments = comments.select("id", "user_id", "creation_date").distinct()
    comment_activity = distinct_comments.select(
        "user_id", one.alias("comments"), *timestamp_cols
    )
    edit_activity = (
        history.filter(col("post_history_type_id").isin(*EDIT_TYPES))
        .groupBy("user_id", "revision_guid")
        .agg(
            F.min("creation_date").alias("first_activity"),
            F.max("creation_date").alias("last_activity"),
        )
        .select("user_id", one.alias("edits"), "first_activity", "last_activity")
    )
    badge_class_flags = [
        (col("class") == code).cast("int").alias(class_name)
        for class_name, code in BADGE_CLASSES.items()
    ]
    badge_awards = (
        badges.select("id", "user_id", "class")
        .distinct()
        .select("user_id", *badge_class_flags)
    )

    metric_cols = [
        "questions",
        "answers",
        "post_score",
        "comments",
        "edits",
        *BADGE_CLASSES,
    ]
    totals = (
        union_all([post_activity, comment_activity, edit_activity, badge_awards])
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in metric_cols),
            F.min("first_activity").alias("first_activity"),
            F.max("last_activity").alias("last_activity"),
        )
    )
    return (
        users.select(col("id").alias("user_id"))
        .join(totals, "user_id", "left")
        .fillna(0, subset=metric_cols)
    )


def compute_cohort_retention(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that posts or comments ``months_since`` calendar months later.

    Activity is deduplicated to one row per user and month before the join with users.
    """
    cohorts = users.select(
        col("id").alias("user_id"), utc_month("creation_date").alias("cohort_month")
    )
    month = utc_month("creation_date").alias("month")
    active_months = union_all(
        [
            posts.select(col("owner_user_id").alias("user_id"), month),
            comments.select("user_id", month),
        ]
    ).distinct()
    active_user_counts = (
        active_months.join(cohorts, "user_id")
        .select(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_users"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return active_user_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def compute_newcomer_retention(posts: DataFrame) -> DataFrame:
    """Compute newcomer retention by year and time to first answer.

    A newcomer is a user whose earliest post is a question. Its ``reception`` is ``prompt`` if it was
    answered within a day, ``late`` if after that, or ``unanswered``. The user has returned if they
    posted again more than a day after asking.

    Returns ``(first_year, reception, newcomers, returned, return_rate)``.
    """
    posts_with_owner = posts.filter(col("owner_user_id").isNotNull())
    newcomer_questions = top_k_per_group(
        posts_with_owner, ["owner_user_id"], ["creation_date", "id"], 1
    ).filter(is_question())
    last_post_times = posts_with_owner.groupBy("owner_user_id").agg(
        F.max("creation_date").alias("last_posted")
    )

    wait_seconds, activity_span_seconds = (
        whole_seconds_between("creation_date", end_col)
        for end_col in ("answered_at", "last_posted")
    )
    response_category = (
        when(wait_seconds.isNull(), "unanswered")
        .when(wait_seconds <= SECONDS_PER_DAY, "prompt")
        .otherwise("late")
    )
    return (
        newcomer_questions.join(last_post_times, "owner_user_id")
        .join(get_first_answer_times(posts), "id", "left")
        .groupBy(
            utc_year("creation_date").alias("first_year"),
            response_category.alias("reception"),
        )
        .agg(
            count("*").alias("newcomers"),
            count_if(activity_span_seconds > SECONDS_PER_DAY).alias("returned"),
        )
        .withColumn("return_rate", col("returned") / col("newcomers"))
    )


def summarize_badges(badges: DataFrame) -> DataFrame:
    """Return each badge's award count, distinct holder count, first and last award dates, and first recipient."""
    return (
        badges.distinct()
        .groupBy("name", "class", "tag_based")
        .agg(
            count("*").alias("awards"),
            count_distinct("user_id").alias("holders"),
            F.min("date").alias("first_awarded"),
            F.max("date").alias("last_awarded"),
            min_by("user_id", struct("date", "id")).alias("first_user_id"),
        )
    )

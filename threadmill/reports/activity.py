"""Reports on forum activity over time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_format,
    date_sub,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    sequence,
    weekday,
    when,
)

from threadmill.functions.dates import utc_day, utc_hour, utc_month
from threadmill.functions.posts import is_answer, is_question
from threadmill.operators.frames import union_all, union_labelled
from threadmill.operators.summaries import hll_sketch_sql

TREND_WINDOW_DAYS = 28


def count_created_per_day(df: DataFrame) -> DataFrame:
    """Return ``(creation_date, count)`` for any table with creation dates, newest first. Empty days are omitted."""
    return _count_by_period_desc(df, utc_day("creation_date"), "creation_date")


def count_created_per_month(df: DataFrame) -> DataFrame:
    """Return ``(creation_date_month, count)``, newest first. Each month is represented by its first day."""
    return _count_by_period_desc(df, utc_month("creation_date"), "creation_date_month")


def _count_by_period_desc(df: DataFrame, period: Column, column_name: str) -> DataFrame:
    return df.groupBy(period.alias(column_name)).count().orderBy(desc(column_name))


def _count_per_table(
    group_keys: Mapping[str, Column], **tables: DataFrame
) -> DataFrame:
    """Count rows by key, with one column per table. A union needs one shuffle; joining counts needs several."""
    unioned = union_labelled(
        {
            table: df.withColumns(group_keys).select(*group_keys)
            for table, df in tables.items()
        }
    )
    return unioned.groupBy(*group_keys).agg(
        *(count_if(col("table_name") == table).alias(table) for table in tables)
    )


def _distinct_dated_ids(df: DataFrame) -> DataFrame:
    return df.select("id", "creation_date").dropna().distinct()


def count_posts_and_new_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``(creation_date_month, posts, new_users)`` for months with posts or signups. Missing counts are 0."""
    return _count_per_table(
        {"creation_date_month": utc_month("creation_date")},
        posts=posts,
        new_users=users,
    )


def count_activity_by_hour_of_week(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``(weekday, hour, questions, answers, comments)`` for each active UTC hour of the week. Monday is 1."""
    return _count_per_table(
        {
            "weekday": weekday(utc_day("creation_date")) + 1,
            "hour": utc_hour("creation_date"),
        },
        questions=posts.filter(is_question()),
        answers=posts.filter(is_answer()),
        comments=_distinct_dated_ids(comments),
    )


def compute_daily_activity_trend(
    posts: DataFrame, comments: DataFrame, votes: DataFrame, users: DataFrame
) -> DataFrame:
    """Build a gap-filled daily series of posts, comments, votes and new accounts, each counted once per id.

    ``posts_avg_28d`` is the trailing 28-day moving average (over fewer days at the start of the series),
    and ``posts_to_date`` is the running total. The window functions process one row per calendar day,
    regardless of input size.
    """
    tables = {
        "posts": posts,
        "comments": _distinct_dated_ids(comments),
        "votes": _distinct_dated_ids(votes),
        "new_users": users,
    }
    daily_counts = _count_per_table({"day": utc_day("creation_date")}, **tables)

    fill_end_date = coalesce(
        date_sub(lead("day").over(Window.orderBy("day")), 1), "day"
    )
    date_spine = daily_counts.withColumn("until", fill_end_date).withColumn(
        "activity_date", explode(sequence("day", "until"))
    )
    has_activity = col("activity_date") == col("day")
    date_window = Window.orderBy("activity_date")
    return (
        date_spine.select(
            "activity_date",
            *(
                when(has_activity, col(name)).otherwise(0).alias(name)
                for name in tables
            ),
        )
        .withColumn(
            f"posts_avg_{TREND_WINDOW_DAYS}d",
            avg("posts").over(date_window.rowsBetween(1 - TREND_WINDOW_DAYS, 0)),
        )
        .withColumn(
            "posts_to_date",
            F.sum("posts").over(date_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )


def estimate_active_users(
    posts: DataFrame, comments: DataFrame, post_history: DataFrame
) -> DataFrame:
    """Estimate ``(period, active_users)`` for every month (``2022-03``), every year (``2022``) and ``all``.

    A user is active when they post, comment or appear in the edit history. Only monthly HyperLogLog
    sketches are shuffled, and longer periods are unions of those sketches, so a user counts once per period.
    """
    user_events = union_all(
        [
            posts.select(col("owner_user_id").alias("user_id"), "creation_date"),
            comments.select("user_id", "creation_date"),
            post_history.select("user_id", "creation_date"),
        ]
    ).dropna()
    monthly_sketches = user_events.groupBy(
        utc_month("creation_date").alias("month")
    ).agg(expr(hll_sketch_sql("user_id")).alias("users"))
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.select(explode(periods).alias("period"), "users")
        .groupBy("period")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("active_users"))
    )

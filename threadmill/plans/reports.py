"""Plans that report on one snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import PERIOD_END, PERIOD_START, RUN_DATE
from threadmill.reports import (
    activity,
    combinations,
    publishing,
    questions,
    subjects,
    tags,
    users,
)
from threadmill.sources.tables import (
    read_table,
    read_tables,
    write_snapshot,
    write_table,
)
from threadmill.sources.workspace import generate_temp_path


def posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per day."""
    return activity.count_created_per_day(read_table(spark, data_dir, "posts"))


def posts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per month."""
    return activity.count_created_per_month(read_table(spark, data_dir, "posts"))


def new_users_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new accounts per month."""
    return activity.count_created_per_month(read_table(spark, data_dir, "users"))


def posts_vs_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and new accounts in a single monthly time series."""
    return activity.count_posts_and_new_users(
        **read_tables(spark, data_dir, "posts", "users")
    )


def daily_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of posts, comments, votes and new accounts, with a moving average of posts."""
    return activity.compute_daily_activity_trend(
        **read_tables(spark, data_dir, "posts", "comments", "votes", "users")
    )


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions, answers and comments by weekday and hour, to show when the forum is busy."""
    return activity.count_activity_by_hour_of_week(
        **read_tables(spark, data_dir, "posts", "comments")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active users per month, per year and overall."""
    return activity.estimate_active_users(
        *read_tables(spark, data_dir, "posts", "comments", "post_history").values()
    )


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 most used tags according to the tags table."""
    return tags.get_top_tags(read_table(spark, data_dir, "tags"))


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's tag string into an array."""
    return tags.with_tag_lists(
        read_table(spark, data_dir, "posts").select("id", "tags")
    )


def tag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uses of every tag per day."""
    return tags.count_tag_uses_by_day(read_table(spark, data_dir, "posts"))


def top_tag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily uses of the top five tags in the tags table."""
    return tags.count_top_tag_uses_by_day(
        **read_tables(spark, data_dir, "posts", "tags")
    )


def top_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute usage counts from posts for the top five tags in the tags table."""
    return tags.count_top_tag_uses(**read_tables(spark, data_dir, "posts", "tags"))


def tag_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts stored in the tags table with counts recomputed from posts."""
    return tags.reconcile_tag_counts(**read_tables(spark, data_dir, "posts", "tags"))


def unlisted_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tags used on posts but missing from the tags table, each with its most likely match."""
    return tags.find_unlisted_tags(**read_tables(spark, data_dir, "posts", "tags"))


def top_tags_by_year(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Pivot the top five tags by year, write one column per tag and return the result with numbered columns."""
    tag_names = tags.get_top_tag_names(read_table(spark, data_dir, "tags"))
    by_year = tags.pivot_tags_by_year(read_table(spark, data_dir, "posts"), tag_names)
    return tags.to_numbered_columns(
        write_table(by_year, store or generate_temp_path(spark, "top-tags-by-year")),
        tag_names,
    )


def tag_totals_in_period(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Count the uses of every tag within a date range."""
    return tags.tag_totals_in_period(
        read_table(spark, data_dir, "posts"), first_day, last_day
    )


def top_tags_in_period(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """List the 15 most used tags within a date range."""
    return tags.top_tags_in_period(
        read_table(spark, data_dir, "posts"), first_day, last_day
    )


def tag_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every tag's yearly rank, share and year-over-year change."""
    return subjects.compute_tag_year_trends(read_table(spark, data_dir, "posts"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for tag pairs."""
    return combinations.compute_tag_cooccurrence(read_table(spark, data_dir, "posts"))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tag combinations with at least 0.1% support among tagged questions."""
    return combinations.find_frequent_tag_sets(read_table(spark, data_dir, "posts"))


def tag_answer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per tag how often and how fast questions get answered, accepted or closed."""
    return subjects.compute_tag_answer_metrics(read_table(spark, data_dir, "posts"))


def top_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-scored questions per tag."""
    return subjects.get_top_questions_per_tag(read_table(spark, data_dir, "posts"))


def top_answerers_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five answerers per tag."""
    return subjects.get_top_answerers_per_tag(
        **read_tables(spark, data_dir, "posts", "users")
    )


def approx_view_quantiles_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of question view counts per tag."""
    return subjects.estimate_view_quantiles_per_tag(
        read_table(spark, data_dir, "posts")
    )


def top_scored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten questions with the highest score."""
    return questions.get_top_scored(read_table(spark, data_dir, "posts"))


def lowest_scored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five questions with the lowest score."""
    return questions.get_lowest_scored(read_table(spark, data_dir, "posts"))


def most_viewed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most viewed questions."""
    return questions.get_most_viewed(read_table(spark, data_dir, "posts"))


def most_commented_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten questions with the most comments."""
    return questions.get_most_commented(read_table(spark, data_dir, "posts"))


def question_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions with and without an accepted answer."""
    return questions.count_questions_by_acceptance(read_table(spark, data_dir, "posts"))


def unanswered_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly backlog of open, unanswered questions."""
    return questions.compute_unanswered_backlog(read_table(spark, data_dir, "posts"))


def question_threads(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Write a table summarizing each question with its answers and comments."""
    threads = questions.summarize_threads(
        **read_tables(spark, data_dir, "posts", "comments")
    )
    return write_table(threads, store or generate_temp_path(spark, "question-threads"))


def bounty_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether bounties attract new answers."""
    return questions.compute_bounty_outcomes(
        **read_tables(spark, data_dir, "votes", "posts")
    )


def longest_tenure_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five users with the longest tenure."""
    return users.get_longest_tenure_users(read_table(spark, data_dir, "users"))


def tenure_by_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user tenure by signup year."""
    return users.summarize_tenure_by_signup_year(read_table(spark, data_dir, "users"))


def user_activity_summary(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Write one row per user summarizing their posts, comments, edits and badges."""
    tables = read_tables(
        spark, data_dir, "users", "posts", "comments", "post_history", "badges"
    )
    return write_table(
        users.summarize_user_activity(*tables.values()),
        store or generate_temp_path(spark, "user-activity"),
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that posts or comments in later months."""
    return users.compute_cohort_retention(
        **read_tables(spark, data_dir, "users", "posts", "comments")
    )


def newcomer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many newcomers post again, grouped by how quickly their first question was answered."""
    return users.compute_newcomer_retention(read_table(spark, data_dir, "posts"))


def badge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each badge's award count, number of recipients and first recipient."""
    return users.summarize_badges(read_table(spark, data_dir, "badges"))


def publish_reports(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, store: str = ""
) -> DataFrame:
    """Write the tables as a dated snapshot, publish its standard reports and return their chart data."""
    root = store or generate_temp_path(spark, "lake")
    snapshot = read_tables(spark, data_dir, "posts", "users", "tags")
    if not store:
        # Only the reports read this temporary copy, and they do not need post bodies, which dominate its size.
        snapshot["posts"] = snapshot["posts"].drop("body")
    write_snapshot(spark, snapshot, root, run_date)
    return publishing.publish_reports(spark, root, run_date)

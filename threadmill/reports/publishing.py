"""Run the standard analysis on one dated snapshot and save every report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit
from pyspark.sql.types import DataType, NumericType

from threadmill.ingest.snapshot import ingest_snapshot
from threadmill.ingest.table import DEFAULT_OPTIONS, IngestOptions
from threadmill.operators.frames import union_all
from threadmill.reports import activity, questions
from threadmill.reports import tags as tag_reports
from threadmill.reports import users as user_reports
from threadmill.session import run_concurrent_actions
from threadmill.sources import layout
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.tables import (
    Tables,
    find_table,
    read_tables,
    create_small_dataframe,
    write_table,
)

TAG_REPORT_SOURCES = (FORUM_TABLES["posts"], FORUM_TABLES["tags"])

_SOURCE_TABLES = ("posts", "users", "tags")
_CHART_POINT_SCHEMA = "chart string, series string, label string, value bigint"


def build_standard_reports(tables: Tables, year: int) -> dict[str, DataFrame]:
    """Build a snapshot's standard reports, skipping those with missing or incompatible source columns.

    ``year`` sets the date range of the ``*_in_period`` reports.
    """
    posts, users, tags = map(tables.get, _SOURCE_TABLES)
    period = date(year, 1, 1), date(year, 12, 31)
    post_date_col = "posts.creation_date"
    signup_date_col = "users.creation_date"
    tag_cols = "tags.tag_name tags.count"
    post_tag_cols = f"{post_date_col} posts.tags"
    question_cols = "posts.id posts.post_type_id posts.title"
    tenure_cols = f"{signup_date_col} users.id users.last_access_date"
    report_specs: dict[str, tuple[str, Callable[[], DataFrame]]] = {
        "posts_per_day": (post_date_col, lambda: activity.count_created_per_day(posts)),
        "posts_per_month": (
            post_date_col,
            lambda: activity.count_created_per_month(posts),
        ),
        "new_users_per_month": (
            signup_date_col,
            lambda: activity.count_created_per_month(users),
        ),
        "posts_vs_new_users": (
            f"{post_date_col} {signup_date_col}",
            lambda: activity.count_posts_and_new_users(posts, users),
        ),
        "top_tags": (tag_cols, lambda: tag_reports.get_top_tags(tags)),
        "tag_daily_counts": (
            post_tag_cols,
            lambda: tag_reports.count_tag_uses_by_day(posts),
        ),
        "top_tag_daily_counts": (
            f"{post_tag_cols} {tag_cols}",
            lambda: tag_reports.count_top_tag_uses_by_day(posts, tags),
        ),
        "top_tag_totals": (
            f"posts.tags {tag_cols}",
            lambda: tag_reports.count_top_tag_uses(posts, tags),
        ),
        "tag_count_reconciliation": (
            f"posts.tags {tag_cols} tags.id",
            lambda: tag_reports.reconcile_tag_counts(posts, tags),
        ),
        "top_tag_yearly_counts": (
            f"{post_tag_cols} {tag_cols}",
            lambda: tag_reports.count_top_tag_uses_by_year(posts, tags),
        ),
        "top_tags_by_year": (
            f"{post_tag_cols} {tag_cols}",
            lambda: tag_reports.pivot_tags_by_year(
                posts, tag_reports.get_top_tag_names(tags)
            ),
        ),
        "tag_totals_in_period": (
            post_tag_cols,
            lambda: tag_reports.tag_totals_in_period(posts, *period),
        ),
        "top_tags_in_period": (
            post_tag_cols,
            lambda: tag_reports.top_tags_in_period(posts, *period),
        ),
        "longest_tenure_users": (
            tenure_cols,
            lambda: user_reports.get_longest_tenure_users(users),
        ),
        "top_scored_questions": (
            f"{question_cols} posts.score posts.tags",
            lambda: questions.get_top_scored(posts),
        ),
        "lowest_scored_questions": (
            f"{question_cols} posts.score",
            lambda: questions.get_lowest_scored(posts),
        ),
        "most_viewed_questions": (
            f"{question_cols} posts.view_count posts.tags",
            lambda: questions.get_most_viewed(posts),
        ),
        "most_commented_questions": (
            f"{question_cols} posts.comment_count posts.tags",
            lambda: questions.get_most_commented(posts),
        ),
        "question_acceptance": (
            "posts.post_type_id posts.accepted_answer_id",
            lambda: questions.count_questions_by_acceptance(posts),
        ),
    }
    available_cols = {
        f"{name}.{field.name}"
        for name, df in tables.items()
        for field in FORUM_TABLES[name].table_schema
        if field.name in df.columns
        and _is_compatible_type(df.schema[field.name].dataType, field.dataType)
    }
    return {
        name: build()
        for name, (required_cols, build) in report_specs.items()
        if available_cols.issuperset(required_cols.split())
    }


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return (
        actual == expected
        or isinstance(actual, NumericType)
        and isinstance(expected, NumericType)
    )


def publish_reports(
    spark: SparkSession,
    root: str,
    run_date: date,
    year: int | None = None,
    *,
    partial: bool = False,
) -> DataFrame:
    """Write a snapshot's standard reports to ``reports/<run_date>/``, overwriting existing output.

    ``year`` defaults to the last full year before the run date. Unless ``partial`` is set, the posts,
    users and tags tables must all be fully written. Returns the chart data points.
    """
    year = year or run_date.year - 1
    snapshot_dir = layout.snapshot_folder(root, run_date)
    table_names = [
        name
        for name in _SOURCE_TABLES
        if not partial or find_table(spark, snapshot_dir, name)
    ]
    reports = build_standard_reports(
        read_tables(spark, snapshot_dir, *table_names) if table_names else {}, year
    )
    saved_reports = run_concurrent_actions(
        spark,
        lambda name: write_table(
            reports[name], layout.report_table(root, run_date, name)
        ),
        reports,
    )
    return union_all(
        [
            create_small_dataframe(spark, [], _CHART_POINT_SCHEMA),
            *build_chart_series(dict(zip(reports, saved_reports)), year),
        ]
    )


def build_chart_series(reports: Mapping[str, DataFrame], year: int) -> list[DataFrame]:
    """Build the chart series as ``(chart, series, label, value)`` DataFrames for use with any plotting tool."""

    def select_points(
        report_name: str, chart_name: str, series: Column, label: Column, value_col: str
    ) -> DataFrame:
        return reports[report_name].select(
            lit(chart_name).alias("chart"),
            series.alias("series"),
            label.cast("string").alias("label"),
            col(value_col).cast("bigint").alias("value"),
        )

    month = date_format("creation_date_month", "yyyy-MM")
    chart_specs = {
        "posts_per_month": ("activity", lit("posts"), month, "count"),
        "new_users_per_month": ("activity", lit("new_users"), month, "count"),
        "top_tags": ("top_tags", lit("stored"), col("tag_name"), "count"),
        "top_tag_yearly_counts": (
            "top_tags_by_year",
            col("tag"),
            col("creation_year"),
            "count",
        ),
        "top_tags_in_period": ("top_tags_in_period", lit(str(year)), col("tag"), "sum"),
    }
    return [
        select_points(report_name, *spec)
        for report_name, spec in chart_specs.items()
        if report_name in reports
    ]


def ingest_and_count_top_tags(
    spark: SparkSession,
    root: str,
    run_date: date,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Ingest a run date's posts and tags from raw XML, then count uses of the top tags by year."""
    ingest_snapshot(spark, root, run_date, TAG_REPORT_SOURCES, options)
    snapshot = read_tables(
        spark, layout.snapshot_folder(root, run_date), "posts", "tags"
    )
    return tag_reports.count_top_tag_uses_by_year(**snapshot)

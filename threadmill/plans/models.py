"""Plans that train models on a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadmill.models import (
    acceptance,
    forecast,
    segments,
    subject_areas,
    tagging,
    topics,
)
from threadmill.plans import PERIOD_START
from threadmill.sources.tables import read_table, read_tables


def predict_acceptance(
    spark: SparkSession, data_dir: str, *, cutoff: date = PERIOD_START
) -> DataFrame:
    """Predict whether a question will get an accepted answer, using features available when it was posted."""
    return acceptance.predict_acceptance(
        **read_tables(spark, data_dir, "posts", "users"), cutoff=cutoff
    )


def suggest_question_tags(
    spark: SparkSession, data_dir: str, *, cutoff: date = PERIOD_START
) -> DataFrame:
    """Suggest three tags for each new question from its title and body."""
    return tagging.suggest_tags(read_table(spark, data_dir, "posts"), cutoff)


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tag communities based on tag co-occurrence in questions."""
    return subject_areas.detect_tag_communities(read_table(spark, data_dir, "posts"))


def recommend_tags_to_answerers(
    spark: SparkSession, data_dir: str, *, cutoff: date = PERIOD_START
) -> DataFrame:
    """Recommend to each answerer five tags they have not answered in yet."""
    return subject_areas.recommend_tags(read_table(spark, data_dir, "posts"), cutoff)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by reputation, voting activity and tenure."""
    return segments.segment_users(read_table(spark, data_dir, "users"))


def forecast_tag_activity(
    spark: SparkSession, data_dir: str, *, cutoff: date = PERIOD_START
) -> DataFrame:
    """Forecast each tag's monthly post count one year ahead."""
    return forecast.forecast_tag_counts(read_table(spark, data_dir, "posts"), cutoff)


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on question text and compute each topic's share by year."""
    return topics.compute_topic_shares(read_table(spark, data_dir, "posts"))

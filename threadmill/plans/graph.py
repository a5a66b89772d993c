"""Plans that analyze the post link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.graph import links
from threadmill.sources.tables import read_table


def linked_post_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the post link graph."""
    return links.find_linked_groups(read_table(spark, data_dir, "post_links"))


def duplicate_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each duplicate to its root question by following chains of duplicate links."""
    return links.find_duplicate_roots(read_table(spark, data_dir, "post_links"))


def post_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each post in the link graph."""
    return links.compute_post_pagerank(read_table(spark, data_dir, "post_links"))


def hops_to_top_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from each post to the nearest of the ten most viewed questions."""
    return links.hops_to_most_viewed(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_links")
    )

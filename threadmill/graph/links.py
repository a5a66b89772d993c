"""Analyses of the post link graph. Links to or from deleted posts are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadmill.functions.posts import DUPLICATE_LINK
from threadmill.graph.components import connected_components
from threadmill.graph.pagerank import pagerank
from threadmill.graph.paths import find_terminal_nodes, find_nearest_origins
from threadmill.operators.ranking import latest_per_key
from threadmill.reports.questions import get_most_viewed


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select(
        col("post_id").alias("source"), col("related_post_id").alias("target")
    ).dropna()


def find_linked_groups(links: DataFrame) -> DataFrame:
    """Return connected components as ``(post_id, group_id, group_size)``, identified by their smallest post id."""
    return connected_components(_links_to_edges(links)).toDF(
        "post_id", "group_id", "group_size"
    )


def find_duplicate_roots(links: DataFrame) -> DataFrame:
    """Resolve each duplicate to its root question, returning ``(post_id, root_id, hops, cyclic)``.

    Only each post's latest duplicate link is used. ``root_id`` is null if the links lead into a cycle.
    """
    duplicate_links = links.filter(
        (col("link_type_id") == DUPLICATE_LINK)
        & (col("post_id") != col("related_post_id"))
    )
    return find_terminal_nodes(
        _links_to_edges(
            latest_per_key(duplicate_links, ["post_id"], ["creation_date", "id"])
        )
    ).select(
        col("source").alias("post_id"),
        col("end").alias("root_id"),
        col("hops").cast("int"),
        col("end").isNull().alias("cyclic"),
    )


def compute_post_pagerank(links: DataFrame) -> DataFrame:
    """Return ``(post_id, in_links, pagerank)``, with each rank within 1% of its exact value."""
    return pagerank(_links_to_edges(links)).withColumnRenamed("node", "post_id")


def hops_to_most_viewed(posts: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(post_id, hops, nearest_question_id)`` for posts connected to the ``k`` most viewed questions."""
    shortest_paths = find_nearest_origins(
        _links_to_edges(links), get_most_viewed(posts, k).select("id")
    )
    return shortest_paths.toDF("post_id", "hops", "nearest_question_id")

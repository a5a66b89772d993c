"""Community detection on weighted graphs by modularity-driven label propagation (Barber and Clark, 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when, zeroifnull

from threadmill.graph.edges import symmetrize_edges
from threadmill.operators.frames import union_all
from threadmill.operators.skew import hot_keys_of, lookup_join
from threadmill.sources.workspace import materialize_and_measure


def find_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return ``(node, community)`` for undirected ``(source, target, weight)`` edges, each listed once.

    Each node starts in its own community. In each iteration it moves to the neighbouring community
    with the highest modularity gain. Updates are synchronous, so two groups can oscillate
    indefinitely. To prevent this, nodes may only move to larger communities (``uphill``) in the first
    iteration and after one that improves modularity by less than ``min_gain``. If that also stalls,
    the best assignment so far is returned. The algorithm uses no randomness.
    """
    directed_edges = symmetrize_edges(edges)
    # A self-loop with null weight carries each node's degree and keeps its current community as a candidate.
    self_loops = (
        directed_edges.groupBy("source")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("target", col("source"))
    )
    directed_edges, graph_metrics = materialize_and_measure(
        union_all([directed_edges, self_loops]),
        weight=F.sum("weight"),
        hubs=hot_keys_of("target"),
    )

    labels = initial_labels = directed_edges.filter(col("degree").isNotNull()).select(
        col("source").alias("node"), "degree", col("source").alias("community")
    )
    best_labels = labels
    best_modularity = -1.0
    hot_communities = []
    stall_count = 0
    while graph_metrics["weight"] and stall_count < 2:
        moves, metrics = materialize_and_measure(
            _find_best_moves(
                directed_edges,
                labels,
                graph_metrics["weight"],
                graph_metrics["hubs"],
                hot_communities,
            ),
            modularity=F.sum("modularity"),
            anywhere=hot_keys_of("anywhere"),
            uphill=hot_keys_of("uphill"),
        )
        stall_count = (
            stall_count + 1 if metrics["modularity"] < best_modularity + min_gain else 0
        )
        if metrics["modularity"] >= best_modularity:
            best_labels = labels
            best_modularity = metrics["modularity"]
        move_col = "uphill" if stall_count or labels is initial_labels else "anywhere"
        labels = moves.select("node", "degree", col(move_col).alias("community"))
        hot_communities = metrics[move_col]
    return best_labels.select("node", "community")


def _find_best_moves(
    edges: DataFrame,
    labels: DataFrame,
    total_weight: float,
    hot_nodes: Sequence[Any],
    hot_communities: Sequence[Any],
) -> DataFrame:
    """Return each node's best candidate communities and its contribution to the current ``modularity``.

    ``anywhere`` is the best candidate overall; ``uphill`` is the best among the current and larger communities.
    """
    degree = col("degree").cast("double")
    volume = col("volume")
    is_current = col("community") == col("home")
    neighbour_labels = labels.select(col("node").alias("target"), "community")
    community_weights = (
        lookup_join(
            edges.drop("degree"), neighbour_labels, "target", hot_keys=hot_nodes
        )
        .groupBy(col("source").alias("node"), "community")
        .agg(zeroifnull(F.sum("weight")).alias("tie"))
    )
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    current_communities = lookup_join(
        labels, volumes, "community", hot_keys=hot_communities
    ).select(
        "node", "degree", col("community").alias("home"), volume.alias("home_volume")
    )
    candidates = lookup_join(
        community_weights, current_communities, "node", hot_keys=hot_nodes
    )
    candidates = lookup_join(
        candidates, volumes, "community", hot_keys=[*hot_nodes, *hot_communities]
    )

    gain = (
        col("tie")
        - degree * when(is_current, volume - degree).otherwise(volume) / total_weight
    )
    sort_key = struct(gain, is_current, "community")
    is_current_or_larger = struct("volume", "community") >= struct(
        "home_volume", "home"
    )
    return candidates.groupBy("node", "degree").agg(
        max_by("community", sort_key).alias("anywhere"),
        max_by("community", when(is_current_or_larger, sort_key)).alias("uphill"),
        (
            F.sum(when(is_current, col("tie") - degree * volume / total_weight))
            / total_weight
        ).alias("modularity"),
    )

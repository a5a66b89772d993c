"""PageRank with a guaranteed relative error bound for every node."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    zeroifnull,
)

from threadmill.graph.edges import simplify_edges
from threadmill.operators.frames import union_all
from threadmill.operators.skew import hot_keys_of, lookup_join
from threadmill.sources.workspace import materialize, materialize_and_measure

_STEPS_PER_CHECKPOINT = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return ``(node, in_links, pagerank)``, ignoring duplicate edges and self-loops. The ranks sum to 1.

    Every node starts with a delta of 1. In each iteration it distributes ``damping`` times its latest
    delta among its targets, and its rank is the sum of its deltas, normalised at the end. Uniformly
    redistributing the mass of dangling nodes would only change the normalisation factor, so it is skipped.

    Once no delta exceeds ``tolerance``, the remaining contributions are at most that fraction of
    each node's rank. The error bound therefore holds for small and large ranks alike.
    """
    edges, graph_metrics = materialize_and_measure(
        simplify_edges(edges), hubs=hot_keys_of("source")
    )
    degrees = materialize(_compute_degrees(edges))
    transitions = materialize(
        _build_transitions(edges, degrees, damping, graph_metrics["hubs"])
    )

    state = degrees.select("node", lit(1.0).alias("fresh"), lit(1.0).alias("received"))
    partial_ranks, total_rank = [], 0.0
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = _propagate_ranks(state, transitions, graph_metrics["hubs"])
        state, metrics = materialize_and_measure(
            state,
            largest=zeroifnull(F.max("fresh")),
            received=zeroifnull(F.sum("received")),
        )
        partial_ranks.append(state.select("node", "received"))
        total_rank += metrics["received"]
        if metrics["largest"] <= tolerance:
            break
        state = state.filter(col("fresh") > 0).withColumn("received", lit(0.0))

    return (
        union_all([degrees.select("node", "in_links"), *partial_ranks])
        .groupBy("node")
        .agg(
            F.sum("in_links").alias("in_links"),
            (F.sum("received") / total_rank).alias("pagerank"),
        )
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("side", "node")
    )
    is_target = col("side") == 1
    return endpoints.groupBy("node").agg(
        count_if(is_target).alias("in_links"), count_if(~is_target).alias("out_links")
    )


def _build_transitions(
    edges: DataFrame, degrees: DataFrame, damping: float, hot_nodes: Sequence[Any]
) -> DataFrame:
    """Return the edges with their transition weight (``share``), plus a null-weight self-loop for every node.

    The self-loop carries a node's running total forward, so each iteration reads the state only once.
    """
    source_nodes = degrees.filter(col("out_links") > 0)
    weights = source_nodes.select(
        col("node").alias("source"), (damping / col("out_links")).alias("share")
    )
    self_loops = degrees.select(
        col("node").alias("source"), col("node").alias("target")
    )
    return union_all(
        [lookup_join(edges, weights, "source", hot_keys=hot_nodes), self_loops]
    )


def _propagate_ranks(
    state: DataFrame, transitions: DataFrame, hot_nodes: Sequence[Any]
) -> DataFrame:
    contribution = col("share") * col("fresh")
    return (
        lookup_join(
            transitions,
            state.withColumnRenamed("node", "source"),
            "source",
            hot_keys=hot_nodes,
        )
        .groupBy(col("target").alias("node"))
        .agg(
            zeroifnull(F.sum(contribution)).alias("fresh"),
            F.sum(coalesce(contribution, "received")).alias("received"),
        )
    )

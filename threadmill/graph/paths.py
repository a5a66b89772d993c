"""Graph traversal: pointer chain resolution and multi-source shortest paths."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when, zeroifnull

from threadmill.graph.components import BATCHES_PER_CHUNK, connected_components
from threadmill.graph.edges import symmetrize_edges, simplify_edges
from threadmill.operators.frames import union_all
from threadmill.operators.skew import hot_keys_of, lookup_join
from threadmill.sources.workspace import materialize, materialize_and_measure

# Most searches converge within this many iterations. Beyond that, pruning unreachable edges is worth the cost.
_STEPS_BEFORE_PRUNING = 8


def find_terminal_nodes(pointers: DataFrame) -> DataFrame:
    """Follow ``(source, target)`` pointers, one per source, to a node with no outgoing pointer.

    Returns ``(source, end, hops)``, with null ``end`` and ``hops`` for paths that lead into a cycle.

    Uses pointer jumping: each iteration replaces a pointer with its target's pointer, so a chain of n
    links takes log n iterations. Every iteration resolves at least one path while acyclic ones remain,
    so any path left unresolved after an iteration without progress is cyclic.
    """
    paths = pointers.select(
        "source",
        "target",
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    prev_unresolved_count = None
    while True:
        paths, metrics = materialize_and_measure(
            paths, open=count_if(~col("ended")), hot=hot_keys_of("target")
        )
        if metrics["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["open"]
        successors = paths.toDF("target", "next_target", "next_hops", "next_ended")
        paths = lookup_join(paths, successors, "target", "left", metrics["hot"]).select(
            "source",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
            coalesce("next_ended", lit(True)).alias("ended"),
        )
    terminal_node, hops = (when(col("ended"), col(name)) for name in ("target", "hops"))
    return paths.select("source", terminal_node.alias("end"), hops.alias("hops"))


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(node, hops, origin)`` for all nodes reachable from ``origins`` over ``(source, target)`` edges.

    Edges are treated as undirected, and ties are broken by the smallest origin. In each iteration every
    task extends the known paths as far as its own edge chunk allows, which is at least one hop.
    Edges whose source has its final distance are then dropped. Long chains therefore end up in few
    chunks, and take a few iterations instead of one per hop. There is no maximum distance.
    """
    paths = materialize(
        origins.toDF("node")
        .distinct()
        .selectExpr("node", "0 AS hops", "node AS origin")
    )
    active_edges, graph_metrics = materialize_and_measure(
        simplify_edges(symmetrize_edges(edges)), hubs=hot_keys_of("source")
    )
    frontier_hops = 0
    for iteration in count():
        if iteration == _STEPS_BEFORE_PRUNING:
            active_edges = lookup_join(
                active_edges,
                _find_reachable_nodes(active_edges, paths),
                "source",
                "left_semi",
                graph_metrics["hubs"],
            )
        labelled_edges = lookup_join(
            active_edges,
            paths.withColumnRenamed("node", "source"),
            "source",
            "left",
            graph_metrics["hubs"],
        )
        labelled_edges = materialize(
            labelled_edges.filter(
                coalesce(col("hops") >= frontier_hops, lit(True))
            ).hint("rebalance")
        )
        paths, metrics = materialize_and_measure(
            _merge_shortest_paths(paths, _follow_within_chunks(labelled_edges)),
            nearest=F.min(when(col("changed"), col("hops"))),
        )
        paths = paths.drop("changed")
        active_edges = labelled_edges.select("source", "target")
        frontier_hops = metrics["nearest"]
        if frontier_hops is None:
            return paths


def _find_reachable_nodes(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Return a ``source`` column of all nodes in components that contain a node with a known path."""
    node_components = materialize(connected_components(edges))
    reachable_components = (
        node_components.join(paths, "node", "left_semi").select("component").distinct()
    )
    return lookup_join(
        node_components, reachable_components, "component", "left_semi"
    ).select(col("node").alias("source"))


def _merge_shortest_paths(known: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the shortest path to each node with a ``changed`` flag. Exact ties keep the known path."""
    all_paths = union_all(
        [
            known.withColumn("changed", lit(False)),
            candidates.withColumn("changed", lit(True)),
        ]
    )
    return (
        all_paths.groupBy("node")
        .agg(F.min(struct("hops", "origin", "changed")).alias("best"))
        .select("node", "best.*")
    )


def _follow_within_chunks(edges: DataFrame) -> DataFrame:
    """Extend known paths with Bellman-Ford in each edge chunk, returning improved ``(node, hops, origin)`` rows."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def relax_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk).sort_by("source")
            nodes, endpoint_idx = np.unique(
                np.concatenate([table["source"], table["target"]]), return_inverse=True
            )
            source, target = endpoint_idx.reshape(2, -1)
            edge_offsets = np.searchsorted(source, np.arange(len(nodes) + 1))

            # Encode each path as a single integer cost that sorts by hops and then by origin.
            known = table.drop_null()
            origins, origin_rank = np.unique(
                known["origin"].to_numpy(), return_inverse=True
            )
            frontier = np.searchsorted(nodes, known["source"].to_numpy())
            cost = np.full(len(nodes), np.iinfo(np.int64).max)
            cost[frontier] = (
                known["hops"].to_numpy().astype(np.int64) * len(origins) + origin_rank
            )
            initial_cost = cost.copy()
            while len(frontier := np.unique(frontier)):
                degrees = edge_offsets[frontier + 1] - edge_offsets[frontier]
                out_edges = np.repeat(
                    edge_offsets[frontier + 1] - np.cumsum(degrees), degrees
                ) + np.arange(degrees.sum())
                out_edges = out_edges[
                    cost[source[out_edges]] + len(origins) < cost[target[out_edges]]
                ]
                np.minimum.at(
                    cost, target[out_edges], cost[source[out_edges]] + len(origins)
                )
                frontier = target[out_edges]
            is_improved = cost < initial_cost
            hops, origin_idx = np.divmod(cost[is_improved], len(origins))
            yield pa.record_batch(
                {
                    "node": nodes[is_improved],
                    "hops": hops.astype(np.int32),
                    "origin": origins[origin_idx],
                }
            )

    return edges.mapInArrow(relax_edges, "node bigint, hops int, origin bigint")

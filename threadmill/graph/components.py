"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from threadmill.graph.edges import simplify_edges
from threadmill.operators.skew import hot_keys_of, lookup_join
from threadmill.sources.workspace import materialize_and_measure

_ENDPOINT_COLUMNS = ("source", "target")

# One million edges at Spark's default Arrow batch size, which limits task memory to about 200 MB.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for every endpoint (a 64-bit id), treating edges as undirected.

    A component is identified by its smallest node id. Each iteration merges every node into a leader
    that it is connected to, and remaps the edges to those leaders. This removes a constant fraction
    of the nodes regardless of topology, so even a long chain takes a logarithmic number of
    iterations, each on less data than the previous one.
    """
    # Deduplicate before the first join, because identical rows would get the same salt.
    edges = edges.select(*_ENDPOINT_COLUMNS).distinct()
    contractions = []
    for iteration in count():
        hot_key_aggs = {
            endpoint: hot_keys_of(endpoint) for endpoint in _ENDPOINT_COLUMNS
        }
        edges, graph_metrics = materialize_and_measure(
            edges, edges=F.count("*"), **hot_key_aggs
        )
        if contractions and not graph_metrics["edges"]:
            break
        leaders, metrics = materialize_and_measure(
            _choose_leaders(edges, iteration), hot=hot_keys_of("leader")
        )
        contractions.append((leaders, metrics["hot"]))
        for endpoint in _ENDPOINT_COLUMNS:
            edges = lookup_join(
                edges,
                leaders.toDF(endpoint, f"{endpoint}_leader"),
                endpoint,
                hot_keys=graph_metrics[endpoint],
            )
        leader_cols = "source_leader", "target_leader"
        edges = simplify_edges(
            edges.select(
                least(*leader_cols).alias("source"),
                greatest(*leader_cols).alias("target"),
            )
        )

    labels, hot_labels = contractions.pop()
    for leaders, hot_leaders in reversed(contractions):
        joined = lookup_join(
            leaders, labels.toDF("leader", "final"), "leader", "left", hot_leaders
        )
        relabelled = joined.select("node", coalesce("final", "leader").alias("leader"))
        labels, metrics = materialize_and_measure(relabelled, hot=hot_keys_of("leader"))
        hot_labels = metrics["hot"]

    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "leader", hot_keys=hot_labels).drop("leader")


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader is the minimum-rank node reachable within any one edge chunk.

    Ranks are rehashed in every iteration. A leader's rank is at most that of any of the node's
    neighbours. Traversing paths within a chunk needs no shuffle, and eliminates most iterations.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_chunk_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            source, target, source_rank, target_rank = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            nodes, first_idx, endpoint_idx = np.unique(
                np.concatenate([source, target]), return_index=True, return_inverse=True
            )
            ranks = np.concatenate([source_rank, target_rank])[first_idx]
            rank_order = np.argsort(ranks, kind="stable")
            left, right = np.argsort(rank_order)[endpoint_idx].reshape(2, -1)

            # Union-find over rank positions: link each root to a smaller one, then compress paths.
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root[root] != root).any():
                    root = root[root]
            leader_idx = rank_order[root]
            yield pa.record_batch(
                {
                    "node": nodes[rank_order],
                    "leader": nodes[leader_idx],
                    "rank": ranks[leader_idx],
                }
            )

    ranked_edges = edges.select(
        *_ENDPOINT_COLUMNS,
        *(
            xxhash64(endpoint, lit(iteration)).alias(f"{endpoint}_rank")
            for endpoint in _ENDPOINT_COLUMNS
        ),
    )
    candidates = ranked_edges.mapInArrow(
        find_chunk_leaders, "node bigint, leader bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))

"""Test the graph algorithms against brute-force references on adversarial graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests import samples
from tests.comparing import assert_same_rows
from threadmill.graph import components, paths
from threadmill.graph.communities import find_communities
from threadmill.graph.pagerank import pagerank
from threadmill.plans import graph as plans
from threadmill.session import session_settings
from threadmill.sources.tables import create_small_dataframe
from threadmill.sources.workspace import get_shared_folder


def make_edges_df(spark, pairs):
    return create_small_dataframe(spark, pairs, "source bigint, target bigint")


def reference_distances(origin, pairs) -> dict:
    neighbours = defaultdict(set)
    for source, target in pairs:
        neighbours[source].add(target)
        neighbours[target].add(source)
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_merge_across_small_batches(spark, small_keys_are_hot):
    rng = random.Random(5)
    chain = list(pairwise(rng.sample(range(1000, 1400), 400)))
    star = [(leaf, -1) for leaf in range(2000, 2300)]
    random_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    pairs = chain + star + random_edges + [(2**62, 2**62), (-(2**63), 2**63 - 1)]
    rng.shuffle(pairs)
    reachable = {
        node: reference_distances(node, pairs)
        for node in {endpoint for pair in pairs for endpoint in pair}
    }

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        result = components.connected_components(make_edges_df(spark, pairs))
    assert_same_rows(
        result,
        [(node, min(members), len(members)) for node, members in reachable.items()],
    )


@pytest.mark.parametrize(
    "plan",
    [plans.linked_post_groups, plans.duplicate_roots, plans.hops_to_top_questions],
)
def test_results_are_materialized_in_shared_storage_not_on_executors(
    spark, odd_forum, plan
):
    files = plan(spark, odd_forum).inputFiles()
    assert files
    assert all(get_shared_folder(spark) in file for file in files)


def test_terminal_nodes_resolve_for_long_chains_and_are_null_for_cycles(spark):
    chain = list(pairwise(range(301)))
    cycle = list(pairwise([*range(500, 564), 500]))
    tail = [(600, 601), (601, 500)]
    expected = [(node, 300, 300 - node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycle + tail
    ]
    assert_same_rows(
        paths.find_terminal_nodes(make_edges_df(spark, chain + cycle + tail)), expected
    )


def test_finds_nearest_origin_and_breaks_ties_by_smallest_id(spark):
    rng = random.Random(6)
    pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(110)] + list(
        pairwise([7, *range(100, 112)])
    )
    origins = [7, 3, 55, 404]
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in reference_distances(origin, pairs).items():
            candidates_by_node[node].append((hops, origin))
    result = paths.find_nearest_origins(
        make_edges_df(spark, pairs),
        create_small_dataframe(spark, zip(origins), "id bigint"),
    )
    assert_same_rows(
        result,
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


@pytest.mark.parametrize(("batch_rows", "chunks"), [("10000", 1), ("1", 10)])
def test_long_chain_converges_within_two_iterations_per_chunk(
    spark, monkeypatch, batch_rows, chunks
):
    original_follow = paths._follow_within_chunks
    calls = []

    def follow_spy(edges):
        calls.append(edges)
        return original_follow(edges.orderBy("source"))

    monkeypatch.setattr(paths, "_follow_within_chunks", follow_spy)
    pairs = [*pairwise(range(501)), *pairwise(range(1000, 1200))]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result = paths.find_nearest_origins(make_edges_df(spark, pairs), spark.range(1))
    assert_same_rows(result, [(node, node, 0) for node in range(501)])
    assert len(calls) <= 2 * chunks


def test_deduplicates_edges_before_joining(spark, monkeypatch):
    original_join = components.lookup_join
    input_row_counts = []

    def join_spy(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(components, "lookup_join", join_spy)
    result = components.connected_components(
        make_edges_df(spark, [(1, 2)] * 3000 + [(3, 3)])
    )
    assert_same_rows(result, [(1, 1, 2), (2, 1, 2), (3, 3, 1)])
    assert max(input_row_counts) <= 3


def assert_matches_exact_pagerank(result, pairs):
    edges = {(source, target) for source, target in pairs if source != target}
    node_index = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge})
    }
    n_nodes = len(node_index)
    adjacency = np.zeros((n_nodes, n_nodes))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, ~adjacency.any(axis=0)] = 1
    exact_ranks = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(n_nodes, 0.15) / n_nodes,
    )
    in_degrees = Counter(target for _, target in edges)
    assert sorted(result.collect()) == [
        (node, in_degrees[node], pytest.approx(exact_ranks[node_index[node]], rel=0.01))
        for node in sorted(node_index)
    ]


def test_post_pagerank_matches_exact_solution(spark, any_forum):
    pairs = [
        (link["post_id"], link["related_post_id"])
        for link in samples.read_table_rows(any_forum, "post_links")
    ]
    assert_matches_exact_pagerank(plans.post_pagerank(spark, any_forum), pairs)


def test_pagerank_handles_hub_in_rank_sink_cycle(spark):
    pairs = [(leaf, 0) for leaf in range(10, 200)] + [
        (0, 1),
        (1, 2),
        (2, 0),
        (5, 5),
        *pairwise(range(300, 340)),
    ]
    assert_matches_exact_pagerank(pagerank(make_edges_df(spark, pairs)), pairs)


def test_cliques_joined_by_low_weight_edges_form_separate_communities(spark):
    cliques = [
        frozenset(range(start, start + size))
        for start, size in [(0, 5), (10, 4), (20, 6), (30, 2)]
    ]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)] + [
        (0, 10, 1),
        (11, 20, 1),
    ]
    members = defaultdict(set)
    for node, community in find_communities(
        create_small_dataframe(spark, edges, "source int, target int, weight int")
    ).collect():
        members[community].add(node)
    assert set(map(frozenset, members.values())) == set(cliques)

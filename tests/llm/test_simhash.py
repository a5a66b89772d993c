"""Test SimHash fingerprints and clusters against a brute-force pairwise reference in Python."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    lower,
    random_text,
    with_conflicting_columns,
    words,
)
from threadmill.llm import queries, simhash
from threadmill.sources.tables import create_small_dataframe


def reference_fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        tokens[start : start + 3]
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_clusters(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return reference_components(fingerprints, edges)


def test_fingerprints_and_clusters_match_brute_force(spark, odd_corpus):
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in odd_corpus.documents
    ]
    clusters = reference_clusters({value for _, value in fingerprints}, 3)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    min_ids = {
        cluster: min(
            (doc_id for doc_id, value in rows_with_id if value in cluster), default=None
        )
        for cluster in clusters.values()
    }
    expected = [
        (doc_id, f"{value:016x}", min_ids[clusters[value]])
        for doc_id, value in fingerprints
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, odd_corpus.folder), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_hamming_edges_yield_same_components_as_brute_force(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for value in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))):
        for _ in range(6):
            fingerprints.add(value - (value >> 63 << 64))
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([1, radius, radius, radius + 1])
                )
            )
    edges = simhash.find_hamming_edges(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint long"), radius
    ).collect()
    assert reference_components(fingerprints, edges) == reference_clusters(
        fingerprints, radius
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [1 << bit for bit in range(63)] + [0]
    edges = simhash.find_hamming_edges(
        create_small_dataframe(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        ),
        1,
    ).collect()
    assert len(edges) == 63


def test_deduplication_keeps_one_row_per_cluster(
    spark, small_keys_are_hot, nothing_is_broadcast
):
    long_text = random_text(1, 3000)
    short_text = random_text(2, 50)
    edited_text = long_text + " tail"
    assert (
        reference_fingerprint(long_text) ^ reference_fingerprint(edited_text)
    ).bit_count() <= 3
    rows = [
        (9, long_text),
        (4, edited_text),
        *((i, short_text.upper()) for i in range(20, 60)),
        (7, short_text),
        (7, short_text),
        (None, short_text),
    ]
    rows += [
        (7, random_text(3, 50)),
        (None, random_text(4, 50)),
        (None, random_text(4, 50)),
        (2, None),
        (3, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [
        (4, edited_text),
        (7, short_text),
        (7, random_text(3, 50)),
        (None, random_text(4, 50)),
        (2, None),
    ]
    assert_same_rows(
        deduplicated_df,
        [("mine",) * len(CONFLICTING_COLUMNS) + row for row in expected],
    )

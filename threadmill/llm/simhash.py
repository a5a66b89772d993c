"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints are within a given Hamming radius if and only if some bit pattern is within half that
radius of both. Each distinct fingerprint is therefore expanded into its variants within half the
radius, and fingerprints that share a variant are connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from threadmill.graph.components import connected_components
from threadmill.llm.buffers import apply_in_chunks, list_offsets, offsets_to_segment_ids
from threadmill.llm.columns import (
    ROW_KEY_DDL,
    ascii_lower,
    get_words_from,
    indices,
    evaluate_once,
    long_array,
    row_key,
    text_or_empty,
    split_words,
)
from threadmill.llm.steps import (
    join_by_row_key,
    materialize,
    materialize_with_metrics,
    materialize_for_join,
    get_unused_column_name,
)
from threadmill.operators.frames import union_all
from threadmill.operators.skew import hot_keys_of, lookup_join

_HASHES_PER_CHUNK = 1 << 19
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(row_key, fingerprint)``, a 64-bit SimHash of each document.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. ASCII letters are lowercased,
    and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is treated as one
    shingle, and a text without words has fingerprint zero.
    """

    def hash_shingles(words: Column) -> Column:
        starts = indices(
            greatest(size(words) - shingle_words + 1, least(size(words), lit(1)))
        )
        return transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", *get_words_from(words, start, shingle_words))
            ),
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = apply_in_chunks(
                _majority_bits, batch["hashes"], limit=_HASHES_PER_CHUNK
            )
            yield pa.record_batch(
                {"row_key": batch["row_key"], "fingerprint": fingerprints}
            )

    hashes = evaluate_once(
        split_words(ascii_lower(text_or_empty())), hash_shingles
    ).alias("hashes")
    return docs.select(row_key(), hashes).mapInArrow(
        fingerprint_batches, f"{ROW_KEY_DDL}, fingerprint long"
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each hash list, counting bits with one histogram per byte position."""
    offsets = list_offsets(hashes)
    bin_offsets = offsets_to_segment_ids(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(hashes) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(
        np.packbits(is_set, axis=1, bitorder="little").view(np.int64).ravel()
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = 3, num_passes: int = 2
) -> DataFrame:
    """Return ``(source, target)`` edges between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within Hamming distance ``radius``.

    The inner variants of a fingerprint differ from it in at most ``radius // 2`` bits. With an odd radius,
    one side must flip one more bit. In any pair, one fingerprint has most of the differing bits set, so
    these outer variants only need to clear bits, which reduces them to a quarter.

    A fingerprint that generates a variant is within range of all fingerprints that have it as an inner
    variant, but gets an edge only to the smallest. The edge count is thus linear in the variants, not
    quadratic, and the size of the Hamming ball bounds the fingerprints per variant regardless of skew.

    At radius 3 the variants take about 9 KB per fingerprint. They are shuffled in ``num_passes``
    sequential passes, so executor disks hold only one pass's shuffle data at a time.
    """
    half_radius = radius // 2
    fingerprint = col("fingerprint")
    flip_mask = col("flips")
    inner_df = _explode_bit_flips(fingerprints, range(half_radius + 1))
    outer_df = _explode_bit_flips(fingerprints, [half_radius + 1]).filter(
        fingerprint.bitwiseAND(flip_mask) == flip_mask
    )
    variant = fingerprint.bitwiseXOR(flip_mask).alias("variant")

    def find_candidate_pairs(in_pass: Column) -> DataFrame:
        # Shuffle the flip mask instead of the fingerprint, since it is mostly zeros and compresses well.
        probe_df = (
            (inner_df.union(outer_df) if radius % 2 else inner_df)
            .filter(in_pass)
            .select(variant, "flips")
        )
        build_df = (
            inner_df.filter(in_pass)
            .groupBy(variant)
            .agg(F.min(fingerprint).alias("host"))
        )
        # The build side is a ninth of the rows and evenly distributed. A hash join avoids sorting the probe side.
        joined_df = probe_df.join(build_df.hint("shuffle_hash"), "variant")
        endpoints = col("host"), col("variant").bitwiseXOR(flip_mask)
        pairs = joined_df.select(
            least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
        )
        return materialize(pairs.filter("source < target").distinct())

    pass_id = pmod(xxhash64(fingerprint.bitwiseXOR(flip_mask)), lit(num_passes))
    pairs = union_all(
        find_candidate_pairs(pass_id == index) for index in range(num_passes)
    ).distinct()
    return pairs.filter(bit_count(col("source").bitwiseXOR(col("target"))) <= radius)


def _explode_bit_flips(fingerprints: DataFrame, bit_counts: Iterable[int]) -> DataFrame:
    """Return one row per fingerprint and ``flips`` mask whose number of set bits is in ``bit_counts``."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in bit_counts
        for bits in combinations(range(64), count)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    return fingerprints.select(
        "fingerprint", explode(long_array(signed_masks)).alias("flips")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, row_key)`` for every row.

    Fingerprints that differ in at most ``radius`` bits are connected. ``component_id`` is the smallest id
    in the connected component, and is null only if all its ids are null. Texts without words share
    fingerprint zero. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    fingerprints, metrics = materialize_with_metrics(
        compute_fingerprints(docs, shingle_words), hot=hot_keys_of("fingerprint")
    )
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("row_key.doc_id").alias("first_id")
    )
    # Each row explodes into hundreds, so set the partition count to stop AQE from coalescing small partitions.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = materialize(
        find_hamming_edges(
            distinct_df.select("fingerprint").repartition(
                num_partitions, xxhash64("fingerprint")
            ),
            radius,
        )
    )

    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )
    members, member_metrics = materialize_with_metrics(
        distinct_df.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        ),
        hot=hot_keys_of("component"),
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = lookup_join(
        members, component_ids, "component", hot_keys=member_metrics["hot"]
    )
    labelled_df = lookup_join(
        fingerprints,
        lookup_df.select("fingerprint", "component_id"),
        "fingerprint",
        hot_keys=metrics["hot"],
    )
    return labelled_df.select(
        "row_key.doc_id", "fingerprint", "component_id", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    If several rows have that id, or all ids are null, keep one of them per fingerprint.
    """
    clusters = materialize(
        find_near_duplicates(docs, shingle_words, radius)
    ).withColumn("tie", struct("doc_id", "fingerprint"))
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    min_id_groups = clusters.filter(has_min_id).groupBy("tie")
    ties = materialize(
        min_id_groups.agg(
            F.min("row_key").alias("row_key"), F.count("*").alias("rows")
        ).filter("rows > 1")
    )

    # Only the few rows with duplicate ids need their text shuffled to break ties.
    tied_df = clusters.join(ties, "tie", "left_semi")
    excluded_keys = (
        clusters.filter(~has_min_id).unionByName(tied_df).select("row_key").distinct()
    )
    deduplicated_df = join_by_row_key(
        docs, materialize_for_join(excluded_keys), "left_anti"
    )
    if ties.isEmpty():
        return deduplicated_df
    key_col = get_unused_column_name(docs, "row_key")
    tiebreak_df = join_by_row_key(
        docs, materialize_for_join(ties.select("row_key")), "left_semi"
    )
    return deduplicated_df.union(
        tiebreak_df.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )

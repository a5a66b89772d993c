"""Exact substring deduplication across documents (Lee et al., 2022), using super-k-mer partitioning.

The *minimiser* of a window of words is the smallest hash among its short phrases, so equal windows have
equal minimisers. Adjacent windows usually share a minimiser, and each such run is shuffled as one string
to the minimiser's bucket (Li et al., 2013). This shuffles about three times the corpus size instead of fifty.
Each bucket sorts its windows and compares them word by word, so hash collisions cannot affect the result.

A passage shared by many documents would skew its bucket. Duplicates within a chunk are resolved before
the shuffle, and any minimiser that is still a hot key is repartitioned by the text of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from threadmill.llm.buffers import (
    HASH_MULTIPLIER,
    apply_in_chunks,
    run_start_mask,
    get_string_buffers,
    hash_strings,
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    hash_int64,
    split_words,
    string_array,
    struct_array,
    split_text_batches,
    word_bounds,
)
from threadmill.llm.columns import indices, row_key, text_or_empty
from threadmill.llm.steps import (
    join_by_row_key,
    materialize,
    materialize_with_metrics,
    materialize_for_join,
    with_struct_fields,
)
from threadmill.operators.frames import union_all
from threadmill.operators.skew import hot_keys_of, lookup_join

# A span of a document's words. ``packed`` holds them joined by spaces, or null once they are known duplicates.
_SEGMENT_SCHEMA = "doc_id long, text_hash long, start int, end int, packed string"
_SEGMENT_COLUMNS = ["doc_id", "text_hash", "start", "end", "packed"]

_MIN_HOT_KEY_BYTES = 64 << 10


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    phrase_words: int = 6,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed`` and ``removed_spans``: zero-based, end-exclusive word ranges that may
    overlap. Matching uses the input words without normalization and ignores the whitespace between them.
    Each word is removed with its trailing whitespace, and the rest of the text is unchanged.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching. A null text stays null and has no words. ``phrase_words`` is the minimiser
    length and ``bucket_bytes`` the mean bucket size; neither changes the result.
    """
    if not 2 <= phrase_words <= window:
        raise ValueError("phrase_words must lie between 2 and the window")
    texts = (
        docs.select(row_key(), text_or_empty().alias("text"))
        .select("row_key.*", "text")
        .dropna()
    )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(bucket, window)

    bucketed_df = _assign_buckets(texts, window, phrase_words, bucket_bytes)
    segments, metrics = materialize_with_metrics(
        bucketed_df.groupBy("bucket").applyInArrow(search_bucket, _SEGMENT_SCHEMA),
        n=count("packed"),
    )
    duplicate_dfs = [segments.filter("packed is null")]
    if metrics["n"]:
        duplicate_dfs += _find_hot_key_repeats(
            segments.filter("packed is not null"), window
        )
    by_document = union_all(duplicate_dfs).groupBy(
        struct("doc_id", "text_hash").alias("row_key")
    )
    spans = by_document.agg(
        sort_array(collect_set(struct("start", "end"))).alias("removed_spans")
    )

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans(text: pa.Array, removed_spans: pa.Array) -> pa.Array:
        return apply_in_chunks(
            _remove_word_spans, text.fill_null(""), removed_spans, text.is_null()
        )

    docs_with_spans = join_by_row_key(docs, materialize(spans), "left")
    docs_with_spans = docs_with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return with_struct_fields(docs_with_spans, remove_spans("text", "removed_spans"))


def _assign_buckets(
    texts: DataFrame, window: int, phrase_words: int, bucket_bytes: int
) -> DataFrame:
    """Return super-k-mers with their ``bucket``. Known duplicates and hot keys get negative buckets to skip the search."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            yield _pack_runs(chunk, window, phrase_words)

    def measure_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in pack_batches(batches):
            yield pa.record_batch(
                {
                    "minimiser": runs["minimiser"],
                    "size": pc.binary_length(runs["packed"]),
                }
            )

    # Packing twice is cheaper than materializing an intermediate result three times the corpus size.
    key_sizes = (
        texts.mapInArrow(measure_runs, "minimiser long, size int")
        .groupBy("minimiser")
        .agg(F.sum("size").alias("size"))
    )
    key_sizes, metrics = materialize_with_metrics(key_sizes, total=F.sum("size"))
    total_bytes = metrics["total"] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(4 * num_partitions, ceil(total_bytes / bucket_bytes))
    hot_keys = key_sizes.filter(
        col("size")
        > min(bucket_bytes, max(total_bytes / num_buckets, _MIN_HOT_KEY_BYTES))
    )

    runs = texts.mapInArrow(pack_batches, f"{_SEGMENT_SCHEMA}, minimiser long").join(
        materialize_for_join(hot_keys), "minimiser", "left"
    )
    minimiser_bucket = pmod(xxhash64("minimiser"), lit(num_buckets))
    passthrough_bucket = -1 - pmod(xxhash64("doc_id", "start"), lit(num_buckets))
    bucket = when(isnotnull("packed") & isnull("size"), minimiser_bucket).otherwise(
        passthrough_bucket
    )
    return runs.select(*_SEGMENT_COLUMNS, bucket.alias("bucket"))


def _phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash of ``length`` words at each position by summing the hashes of adjacent word pairs."""
    words = words.astype(np.uint64)
    prefix_sums = np.zeros(len(words), np.uint64)
    np.cumsum(hash_int64(words[:-1] * HASH_MULTIPLIER + words[1:]), out=prefix_sums[1:])
    return prefix_sums[length - 1 :] - prefix_sums[: 1 - length]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_window_starts(
    word_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word offset and row index of every window that fits within a single text."""
    counts = np.maximum(np.diff(word_offsets) - window + 1, 0)
    return concat_ranges(word_offsets[:-1], counts), offsets_to_segment_ids(
        lengths_to_offsets(counts)
    )


def _merge_windows(
    starts: np.ndarray, is_run_start: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of consecutive windows."""
    return starts[is_run_start], starts[np.roll(is_run_start, -1)] + window


def _pack_runs(chunk: pa.RecordBatch, window: int, phrase_words: int) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    hashes = _phrase_hashes(hash_strings(words.distinct)[words.codes], phrase_words)
    starts, row_indices = _find_window_starts(words.offsets, window)
    minimisers = _sliding_minimum(hashes, window - phrase_words + 1)[starts]
    is_run_start = run_start_mask(minimisers, row_indices)
    (start, end), row_indices = (
        _merge_windows(starts, is_run_start, window),
        row_indices[is_run_start],
    )

    text_bytes, byte_offsets = get_string_buffers(
        pc.binary_join_element_wise(words.distinct, "", " ").take(words.codes)
    )
    text_bytes, bounds = text_bytes.tobytes(), zip(
        byte_offsets[start].tolist(), (byte_offsets[end] - 1).tolist()
    )
    packed = pa.array(
        [text_bytes[byte_start:byte_end] for byte_start, byte_end in bounds],
        pa.binary(),
    ).view(pa.string())

    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    run_codes = packed.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(run_codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, run_codes, doc_ids)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text_hash": chunk["text_hash"].take(row_indices),
            "start": (start - words.offsets[row_indices]).astype(np.int32),
            "end": (end - words.offsets[row_indices]).astype(np.int32),
            "packed": pc.if_else(doc_ids > min_doc_ids[run_codes], None, packed),
            "minimiser": minimisers[is_run_start].view(np.int64),
        }
    )


def _find_repeats_in_bucket(bucket: pa.Table, window: int) -> pa.Table:
    """Return the segments whose windows also occur under a smaller id. Negative buckets are passed through."""
    if bucket["bucket"][0].as_py() < 0:
        return bucket.select(_SEGMENT_COLUMNS)
    words = split_words(bucket["packed"].combine_chunks())
    starts, row_indices = _find_window_starts(words.offsets, window)
    doc_ids = bucket["doc_id"].to_numpy()[row_indices]
    duplicate_indices = np.flatnonzero(
        _min_doc_id_per_window(words.codes, starts, doc_ids, window) < doc_ids
    )

    starts, row_indices = starts[duplicate_indices], row_indices[duplicate_indices]
    is_run_start = run_start_mask(starts - np.arange(len(starts)))
    (start, end), row_indices = (
        _merge_windows(starts, is_run_start, window),
        row_indices[is_run_start],
    )
    shift = bucket["start"].to_numpy()[row_indices] - words.offsets[row_indices]
    keys = (bucket[name].take(row_indices) for name in ("doc_id", "text_hash"))
    span = ((position + shift).astype(np.int32) for position in (start, end))
    return pa.table(
        [*keys, *span, pa.nulls(len(row_indices), pa.string())], _SEGMENT_COLUMNS
    )


def _min_doc_id_per_window(
    words: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return, for each window, the smallest document id among identical windows.

    Windows are sorted by hash and compared with the first of their hash group. Hash collisions are
    resolved in later iterations.
    """
    hashes = _phrase_hashes(words, window)[starts]
    pending = np.argsort(hashes)
    min_doc_ids = doc_ids.copy()
    while len(pending):
        is_first = run_start_mask(hashes[pending])
        references = pending[is_first][np.cumsum(is_first) - 1][~is_first]
        candidates = pending[~is_first]
        is_match = np.ones(len(candidates), bool)
        left = starts[references]
        right = starts[candidates]
        for offset in range(window):
            is_match &= words[offset:].take(left) == words[offset:].take(right)
        np.minimum.at(min_doc_ids, references[is_match], doc_ids[candidates[is_match]])
        min_doc_ids[candidates[is_match]] = min_doc_ids[references[is_match]]
        pending = candidates[~is_match]
    return min_doc_ids


def _find_hot_key_repeats(runs: DataFrame, window: int) -> list[DataFrame]:
    """The repeats among the runs of heavy minimisers: first whole runs, then the windows of those that are left."""
    flagged_runs = _mark_repeats(runs)
    remaining_runs = flagged_runs.filter("not is_repeat").withColumn(
        "words", split("packed", " ")
    )
    windows_df = remaining_runs.withColumn(
        "offset", explode(indices(size("words") - window + 1))
    )
    start = col("start") + col("offset")
    packed = array_join(F.slice("words", col("offset") + 1, window), " ")
    flagged_windows = _mark_repeats(
        windows_df.select("doc_id", "text_hash", start, start + window, packed).toDF(
            *_SEGMENT_COLUMNS
        )
    )
    return [
        df.filter("is_repeat").select(*_SEGMENT_COLUMNS)
        for df in (flagged_runs, flagged_windows)
    ]


def _mark_repeats(segments: DataFrame) -> DataFrame:
    """Add ``is_repeat``, true if the same text occurs under a smaller id.

    To handle skew, the minimum id is aggregated before the shuffle and the join is salted.
    """
    keyed_df, metrics = materialize_with_metrics(
        segments.withColumn("key", xxhash64("packed")), hot=hot_keys_of("key")
    )
    min_doc_ids = materialize(
        keyed_df.groupBy("key", "packed").agg(F.min("doc_id").alias("earliest"))
    )
    joined_df = lookup_join(
        keyed_df, min_doc_ids, ["key", "packed"], hot_keys=metrics["hot"]
    )
    return joined_df.select(
        *_SEGMENT_COLUMNS, (col("earliest") < col("doc_id")).alias("is_repeat")
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array, is_null: pa.Array) -> pa.Array:
    data, offsets = get_string_buffers(texts)
    word_starts, _ = word_bounds(data, offsets)
    word_offsets = np.searchsorted(word_starts, offsets)
    base_offsets = word_offsets[offsets_to_segment_ids(list_offsets(spans))]
    start_counts, end_counts = (
        np.bincount(
            base_offsets + spans.flatten().field(name).to_numpy(),
            minlength=len(word_starts) + 1,
        )
        for name in ("start", "end")
    )
    removed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts) > 0)

    starts = word_starts[removed_indices]
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    lengths = (
        np.minimum(np.append(word_starts, len(data))[removed_indices + 1], text_ends)
        - starts
    )
    removed_offsets = np.searchsorted(removed_indices, word_offsets)
    cleaned_texts = string_array(
        np.delete(data, concat_ranges(starts, lengths)),
        offsets - lengths_to_offsets(lengths)[removed_offsets],
    )
    return struct_array(
        text=pc.if_else(is_null, None, cleaned_texts),
        n_words=np.diff(word_offsets),
        n_removed=np.diff(removed_offsets),
    )

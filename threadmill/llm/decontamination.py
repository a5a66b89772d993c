"""Detect benchmark passages in a corpus with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

Each window of a benchmark item is represented as a set of shingles with their offsets. A document span
that meets the overlap threshold must contain one of the window's rarest shingles, known as its *prefix*.
Only prefix shingles are joined to the corpus; length and positional filters prune the candidates, and
the rest are verified word by word.

A to Z are lowercased, and words are delimited by any non-alphanumeric ASCII character.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from threadmill.llm.columns import (
    ascii_lower,
    covered_length,
    get_words_from,
    indices,
    evaluate_once,
    row_key,
    text_or_empty,
)
from threadmill.llm.steps import (
    join_by_row_key,
    materialize,
    materialize_with_metrics,
    materialize_for_join,
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document span to a benchmark window.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter or
    ``window_words`` is ``None``. A span of the same length matches if it has at least a ``containment``
    fraction of the window's shingles at the same offsets; 1.0 requires an exact word match.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.containment <= 1
            or self.shingle_words < 1
            or self.window_words == 0
        ):
            raise ValueError(f"not a usable way to match: {self}")

    def shingles(self, length: Column) -> Column:
        """Return the number of shingles in a window of ``length`` words. A window shorter than a shingle has one."""
        return greatest(length - self.shingle_words + 1, lit(1))

    def needed(self, length: Column) -> Column:
        """Return the minimum number of shared shingles required to match a window of ``length`` words."""
        return ceil(F.round(self.shingles(length) * self.containment, 9))


class _SearchResult(NamedTuple):
    lengths: DataFrame  # (row_key, n_words), one per input row
    occurrences: DataFrame  # (row_key, start, end, window)
    windows: DataFrame  # (item_id, window, length)


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, spans, item_ids)`` for every document.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. ``spans`` holds the matches as sorted,
    zero-based, end-exclusive word ranges, and ``n_hit`` counts the words they cover. Items with no words
    match nothing, and duplicate items count once. Items with a null id contribute to ``spans`` and
    ``n_hit`` but are omitted from ``item_ids``.
    """
    result = _search(docs_df, benchmark_df, config)
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    spans_df = result.occurrences.groupBy("row_key").agg(sorted_spans.alias("spans"))
    matched_items_df = (
        result.occurrences.select("row_key", "window")
        .distinct()
        .join(materialize_for_join(result.windows), "window")
    )
    item_ids_df = matched_items_df.groupBy("row_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    report_df = result.lengths.join(
        spans_df.join(item_ids_df, "row_key"), "row_key", "left"
    )
    report_df = report_df.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    n_hit = covered_length(col("spans")).alias("n_hit")
    return report_df.select("row_key.doc_id", "n_words", n_hit, "spans", "item_ids")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window. An empty benchmark keeps all documents."""
    contaminated_keys_df = (
        _search(docs_df, benchmark_df, config).occurrences.select("row_key").distinct()
    )
    return join_by_row_key(
        docs_df, materialize_for_join(contaminated_keys_df), "left_anti"
    )


def _search(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> _SearchResult:
    windows_df, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark_df, config),
        longest=F.max("length"),
        widths=collect_set(least("length", lit(config.shingle_words))),
    )
    shingles_df = _build_window_shingles(windows_df, config)
    scanned_df = materialize(
        _build_postings(
            docs_df, shingles_df, metrics["widths"] or [config.shingle_words]
        )
    )
    postings_df = scanned_df.filter("is_known").select(
        "row_key", "n_words", "position", "token"
    )
    prefixes_df = materialize_for_join(
        _select_prefix_shingles(shingles_df, postings_df, config)
    )
    candidates_df = materialize(
        _find_candidates(postings_df, prefixes_df, metrics["longest"] or 1, config)
    )
    lengths_df = scanned_df.filter("is_first").select(
        "row_key", col("n_words").cast("long")
    )
    return _SearchResult(
        lengths_df,
        materialize(_verify_candidates(docs_df, candidates_df, config)),
        windows_df,
    )


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def _hash_shingle(words: Column, start: Column, width: int) -> Column:
    """Hash the shingle at ``start``. Hashing skips nulls, so the shingle is truncated at the end of the array."""
    return xxhash64(*get_words_from(words, start, width))


def _build_benchmark_windows(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    n_words = size("words")
    items_df = benchmark_df.select("item_id", _extract_words().alias("words")).filter(
        n_words > 0
    )
    items_df = items_df.withColumn("length", least(n_words, lit(config.window_words)))
    starts_df = items_df.withColumn(
        "start", explode(indices(n_words - col("length") + 1))
    )
    window_text = array_join(F.slice("words", col("start") + 1, col("length")), " ")
    return starts_df.select("item_id", window_text.alias("window"), "length").distinct()


def _build_window_shingles(windows_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``(window, length, offset, token)`` for each shingle of every distinct window."""

    def hash_shingles(words: Column) -> Column:
        offsets = indices(config.shingles(size(words)))
        return transform(
            offsets, lambda offset: _hash_shingle(words, offset, config.shingle_words)
        )

    distinct_df = windows_df.select("window", "length").distinct()
    return distinct_df.select(
        "*",
        posexplode(evaluate_once(split("window", " "), hash_shingles)).alias(
            "offset", "token"
        ),
    )


def _build_postings(
    docs_df: DataFrame, shingles_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the document shingles that occur in the benchmark, plus each document's first shingle.

    This is the only pass over every word in the corpus.
    """
    words = col("words")
    position = col("position")
    positions_df = docs_df.select(row_key(), _extract_words().alias("words")).select(
        "*", posexplode_outer(words).alias("position", "word")
    )
    tokens_df = positions_df.select(
        "row_key",
        size(words).alias("n_words"),
        position,
        posexplode(
            array(*(_hash_shingle(words, position, width) for width in widths))
        ).alias("variant", "token"),
    )
    benchmark_tokens_df = materialize_for_join(
        shingles_df.select("token").distinct().withColumn("is_known", lit(True))
    )
    is_first = (coalesce(position, lit(0)) == 0) & (col("variant") == 0)
    return (
        tokens_df.join(benchmark_tokens_df, "token", "left")
        .withColumn("is_first", is_first)
        .filter("is_known or is_first")
    )


def _select_prefix_shingles(
    shingles_df: DataFrame, postings_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, taking one more than a match is allowed to miss."""
    length = col("length")
    frequencies_df = shingles_df.join(
        postings_df.groupBy("token").count(), "token", "left"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("count"), "offset")
    )
    ranked_df = frequencies_df.withColumn("rarity", frequency_rank)
    is_prefix = col("rarity") <= config.shingles(length) - config.needed(length) + 1
    return ranked_df.filter(is_prefix & isnotnull("count")).select(
        "token", "window", "length", "offset"
    )


def _find_candidates(
    postings_df: DataFrame,
    prefixes_df: DataFrame,
    max_window_length: int,
    config: MatchConfig,
) -> DataFrame:
    """Collect the ``(start, window)`` candidates that pass both filters, for each document that has any.

    The length filter requires the window to fit inside the document when aligned on the matched shingle.
    The positional filter requires enough benchmark shingles before and after it to reach the overlap threshold.
    """
    length, offset = col("length"), col("offset")
    window_spec = Window.partitionBy("row_key").orderBy("position")
    neighbor_counts_df = postings_df.distinct().select(
        "*",
        count("*")
        .over(window_spec.rangeBetween(-max_window_length, -1))
        .alias("before"),
        count("*").over(window_spec.rangeBetween(1, max_window_length)).alias("after"),
    )
    start = col("position") - offset
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    max_overlap = (
        least("before", offset)
        + 1
        + least("after", config.shingles(length) - 1 - offset)
    )
    matches_df = neighbor_counts_df.join(prefixes_df, "token").filter(
        in_bounds & (max_overlap >= config.needed(length))
    )
    return matches_df.groupBy("row_key").agg(
        collect_set(struct(start.alias("start"), "window")).alias("candidates")
    )


def _verify_candidates(
    docs_df: DataFrame, candidates_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Verify candidates word by word to rule out hash collisions. Only candidate documents are tokenized again."""

    def match_window(
        words: Column, candidate: Column, expected_words: Column
    ) -> Column:
        start = candidate["start"]
        length = size(expected_words)

        def count_matching_shingles(word_matches: Column) -> Column:
            def is_shingle_match(offset: Column) -> Column:
                return array_min(
                    array(*get_words_from(word_matches, offset, config.shingle_words))
                )

            return size(F.filter(indices(config.shingles(length)), is_shingle_match))

        overlap = evaluate_once(
            transform(
                expected_words, lambda word, offset: word == words[start + offset]
            ),
            count_matching_shingles,
        )
        span = struct(
            start.alias("start"),
            (start + length).alias("end"),
            candidate["window"].alias("window"),
        )
        return when(overlap >= config.needed(length), span)

    def find_occurrences(words: Column) -> Column:
        def verify_candidate(candidate: Column) -> Column:
            return evaluate_once(
                split(candidate["window"], " "),
                lambda expected_words: match_window(words, candidate, expected_words),
            )

        return array_compact(transform("candidates", verify_candidate))

    # Semi-join on the keys first to avoid shuffling clean texts; they stay broadcastable at far larger scale than the candidates.
    candidate_docs_df = docs_df.select(row_key(), "text").join(
        materialize_for_join(candidates_df.select("row_key")), "row_key", "left_semi"
    )
    return candidate_docs_df.join(candidates_df, "row_key").select(
        "row_key", inline(evaluate_once(_extract_words(), find_occurrences))
    )

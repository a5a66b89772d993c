"""A word-level unigram model with add-one smoothing, used as an exact baseline for the attention model.

Tokens are the ASCII-lowercased words plus one end-of-text token per text. Common words are looked up
locally in each task. The rest are joined to their counts, and are too rare to become hot join keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from threadmill.llm.buffers import (
    WORD_CHUNK_BYTES,
    Words,
    list_array,
    offsets_to_segment_ids,
    split_words,
    struct_array,
    split_text_batches,
)
from threadmill.llm.steps import materialize, materialize_with_metrics

LOOKUP_RESULT_TYPE = (
    "struct<n_words: long, known: long, logs: double, rare: array<string>>"
)

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_MAX_COMMON_WORD_LENGTH = 48


class WordCounts:
    """Token frequencies over all rows of ``texts``, counting every occurrence.

    ``common`` holds tokens with a relative frequency of at least ``1 / common_words``, so it has at most
    ``common_words`` rows.
    """

    def __init__(self, texts: DataFrame, common_words: int) -> None:
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "word string, count long"
        )
        self._counts, totals = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            distinct=count("*"),
            ends=F.sum(when(col("word") == _END_TOKEN, col("count"))),
        )
        self._tokens, self._distinct, self._ends = (
            totals[name] or 0 for name in ("tokens", "distinct", "ends")
        )
        is_common = (col("count") >= self._tokens / common_words) & (
            octet_length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        self.common = self._counts.filter(is_common).toArrow()

    def with_scores(self, rows: DataFrame) -> DataFrame:
        """Replace the unique ``row`` key and the ``words`` from :func:`look_up` with token counts and ``base_score``.

        The score sums ``log10((count + 1) / (train_tokens + distinct tokens + 1))`` over the text's tokens,
        and is zero if the training set is empty.
        """
        # Vocabulary partitions are far smaller than word occurrence partitions. A hash join avoids sorting the latter.
        occurrences = rows.select("row", explode("words.rare").alias("word")).join(
            self._counts.hint("shuffle_hash"), "word"
        )
        rare_stats = occurrences.groupBy("row").agg(
            count("*").alias("known"), F.sum(F.log10(col("count") + 1)).alias("logs")
        )
        n_tokens = col("words.n_words") + 1
        log_count_sum = col("words.logs") + zeroifnull("logs") + log10(self._ends + 1)
        scores = {
            "n_tokens": n_tokens,
            "n_known": col("words.known") + zeroifnull("known") + int(self._ends > 0),
            "train_tokens": lit(self._tokens).cast("long"),
            "base_score": log_count_sum
            - n_tokens * log10(self._tokens + self._distinct + 1),
        }
        pruned_df = rows.withColumn("words", col("words").dropFields("rare"))
        return (
            pruned_df.join(materialize(rare_stats), "row", "left")
            .withColumns(scores)
            .drop("row", "words", "known", "logs")
        )


def look_up(words: Words, common: pa.Table) -> pa.Array:
    """Return a :data:`LOOKUP_RESULT_TYPE` struct per text, with totals for its common words and a list of the rest."""
    counts = (
        common["count"]
        .take(pc.index_in(words.distinct, common["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_indices = np.flatnonzero((counts == 0).take(words.codes))
    rare_offsets = np.searchsorted(rare_indices, words.offsets)
    log_count_sums = np.bincount(
        offsets_to_segment_ids(words.offsets),
        np.log10(counts + 1)[words.codes],
        len(words.offsets) - 1,
    )
    return struct_array(
        n_words=np.diff(words.offsets),
        known=np.diff(words.offsets - rare_offsets),
        logs=log_count_sums.astype(float),
        rare=list_array(words.distinct.take(words.codes[rare_indices]), rare_offsets),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, WORD_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        tokens = pa.concat_arrays([words.distinct, pa.array([_END_TOKEN])])
        yield pa.record_batch(
            {"word": tokens, "count": np.append(np.bincount(words.codes), len(chunk))}
        )

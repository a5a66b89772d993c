"""Train the attention model on a corpus and score the corpus with it.

Training makes one pass over the training texts using federated averaging (McMahan et al., 2017).
Texts are hash-partitioned into *replicas* of bounded size. In each phase, a subset of replicas trains
in parallel from the same weights, and Spark averages their updates. Training is independent of the
input partitioning, so reruns and task retries produce the same model, up to floating-point rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
)

from threadmill.llm.attention import Architecture, AttentionModel
from threadmill.llm.buffers import (
    WORD_CHUNK_BYTES,
    Words,
    apply_in_chunks,
    get_string_buffers,
    split_words,
    string_array,
    split_text_batches,
)
from threadmill.llm.columns import ROW_KEY_DDL, row_key, valid_utf8_text
from threadmill.llm.steps import materialize
from threadmill.llm.unigram import LOOKUP_RESULT_TYPE, WordCounts, look_up
from threadmill.llm.viterbi import PieceCodec

# Chunk size in bytes for tokenizing distinct words and for splitting token ids into windows.
_KERNEL_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The replica count starts at one and grows geometrically across phases."""

    architecture: Architecture = Architecture()
    replica_tokens: int = 2_000_000
    phases: int = 3
    learning_rate: float = 0.2


class Corpus:
    """Documents materialized as subword id sequences, tokenized word by word after ASCII lowercasing.

    Rows where ``train_filter`` is false or null are scored but excluded from training. ``common_words``
    limits how much of the unigram baseline is sent to every task and does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        codec: PieceCodec,
        train_filter: Column,
        common_words: int = 1 << 21,
    ) -> None:
        texts_df = docs.select(
            row_key(), train_filter.alias("is_learnt"), valid_utf8_text().alias("text")
        )
        self._baseline = WordCounts(texts_df.filter("is_learnt"), common_words)
        self._vocabulary_size = codec.size
        self._id_type = np.min_scalar_type(codec.size)
        common_lookup = self._baseline.common
        id_type = self._id_type

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_text_batches(batches, WORD_CHUNK_BYTES):
                words = split_words(pc.ascii_lower(chunk["text"]))
                with_ids = chunk.drop_columns("text").append_column(
                    "ids", _pack_ids(words, codec, id_type)
                )
                yield with_ids.append_column("words", look_up(words, common_lookup))

        tokenized_df = texts_df.mapInArrow(
            tokenize,
            f"{ROW_KEY_DDL}, is_learnt boolean, ids binary, words {LOOKUP_RESULT_TYPE}",
        )
        self._rows = materialize(
            tokenized_df.withColumn("row", monotonically_increasing_id())
        )

    def train(self, config: TrainingConfig = TrainingConfig()) -> AttentionModel:
        """Train a model on all tokens in the training rows. With no tokens, it is uniform over the vocabulary.

        Token counts include duplicate texts, but the network trains on deduplicated texts so they cannot dominate.
        """
        sequences_df = self._rows.filter("is_learnt").select("row_key.text_hash", "ids")
        counts = self._count_tokens(sequences_df)
        model = AttentionModel.from_counts(counts, config.architecture)
        num_replicas = ceil(counts.sum() / config.replica_tokens)
        phase_ends = {
            ceil(num_replicas ** (phase / (config.phases - 1)))
            for phase in range(config.phases - 1)
        }
        replica_id = pmod("text_hash", lit(max(1, num_replicas))).alias("replica")
        for phase, (start, end) in enumerate(
            pairwise(sorted({0, *phase_ends, num_replicas}))
        ):
            phase_df = sequences_df.select(replica_id, "*").filter(
                col("replica").between(start, end - 1)
            )
            model = self._train_phase(
                model, phase_df.distinct(), config.learning_rate / (1 + phase)
            )
        return model

    def score(self, model: AttentionModel) -> DataFrame:
        """Return ``(doc_id, is_learnt, n_subwords, score, n_tokens, n_known, train_tokens, base_score)`` per row.

        ``score`` is the log10 probability of the ids followed by the end-of-sequence token. The last four
        columns come from the unigram baseline. Null or empty text has only the end-of-sequence token.
        """
        id_type = self._id_type

        def compute_log10_probabilities(packed_ids: pa.Array) -> pa.Array:
            return pa.array(
                model.log_probabilities(*_unpack_ids(packed_ids, id_type)) * np.log10(2)
            )

        @arrow_udf("double")
        def score_udf(ids: pa.Array) -> pa.Array:
            return apply_in_chunks(
                compute_log10_probabilities, ids, limit=_KERNEL_BYTES
            )

        result_columns = {
            "n_subwords": (octet_length("ids") / id_type.itemsize).cast("long"),
            "score": score_udf("ids"),
        }
        scored_df = self._rows.withColumns(result_columns).select(
            "row_key.doc_id", "is_learnt", *result_columns, "row", "words"
        )
        return self._baseline.with_scores(scored_df)

    def _count_tokens(self, sequences_df: DataFrame) -> np.ndarray:
        """Return the count of each token id, with the end-of-sequence count as the last element."""
        id_type = self._id_type
        size = self._vocabulary_size + 1

        def count_partition_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(size, np.int64)
            for batch in batches:
                np.add.at(counts, _unpack_ids(batch["ids"], id_type)[0], 1)
                counts[-1] += len(batch)
            yield pa.record_batch(
                {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        totals_df = (
            sequences_df.select("ids")
            .mapInArrow(count_partition_tokens, "token long, count long")
            .groupBy("token")
            .sum("count")
        )
        return np.bincount(
            *(column.to_numpy() for column in totals_df.toArrow().columns), size
        )

    def _train_phase(
        self, model: AttentionModel, sequences_df: DataFrame, learning_rate: float
    ) -> AttentionModel:
        """Update each weight row by its mean delta across the replicas that modified it."""
        id_type = self._id_type
        delta_columns = [f"change_{column}" for column in range(model.shape.width)]

        def train_replica(replica: pa.Table) -> pa.Table:
            packed_ids = replica.sort_by("text_hash")["ids"].combine_chunks()
            delta = (
                model.trained(*_unpack_ids(packed_ids, id_type), learning_rate).weights
                - model.weights
            )
            updated_rows = np.flatnonzero(delta.any(axis=1))
            return pa.table(
                [updated_rows, *delta[updated_rows].T], ["row", *delta_columns]
            )

        deltas_df = sequences_df.groupBy("replica").applyInArrow(
            train_replica, f"row long, {' float, '.join(delta_columns)} float"
        )
        updated_rows, *mean_deltas = (
            column.to_numpy()
            for column in deltas_df.groupBy("row").avg(*delta_columns).toArrow().columns
        )
        weights = model.weights.copy()
        weights[updated_rows] += np.column_stack(mean_deltas)
        return replace(model, weights=weights)


def _pack_ids(words: Words, codec: PieceCodec, id_type: np.dtype) -> pa.Array:
    encoded_words = apply_in_chunks(codec.encode, words.distinct, limit=_KERNEL_BYTES)
    ids = encoded_words.cast(pa.list_(pa.from_numpy_dtype(id_type))).take(words.codes)
    offsets = ids.offsets.to_numpy()[words.offsets].astype(np.int64)
    return string_array(ids.values.to_numpy(), offsets * id_type.itemsize, pa.binary())


def _unpack_ids(
    packed_ids: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_string_buffers(packed_ids)
    return data.view(id_type), offsets // id_type.itemsize

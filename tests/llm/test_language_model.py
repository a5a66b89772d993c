"""Test the attention model against per-token and finite-difference references, and corpus scoring with it and the unigram baseline."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import documents, lower, with_conflicting_columns, words
from threadmill.llm import queries
from threadmill.llm.attention import Architecture, AttentionModel, Windows
from threadmill.llm.buffers import lengths_to_offsets
from threadmill.llm.language_model import Corpus, TrainingConfig

ARCHITECTURE = Architecture(width=4, classes=3, overlap=2, stride=3)


@pytest.fixture
def random_model():
    model = AttentionModel.from_counts(np.array([9, 1, 4, 0, 2, 3]), ARCHITECTURE)
    return replace(
        model, weights=np.random.default_rng(1).normal(size=model.weights.shape)
    )


def next_token_probabilities(model, context):
    layers = model._layers(model.weights)
    embeddings = layers.embedding[context]
    attention = np.exp2(
        embeddings @ (embeddings[-1] @ layers.query)
        + layers.distance_bias[: len(context)][::-1]
    )
    context_vector = attention @ embeddings / attention.sum()
    exp_logits = np.exp2(
        np.concatenate([embeddings[-1], context_vector, [1]]) @ layers.output
    )
    return (exp_logits / exp_logits.sum())[model.token_class] * np.exp2(
        model.log_share_of_class
    )


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def reference_unigram_scores(rows):
    tokenized_docs = [(doc_id, [*words(lower(text)), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_same_scores(result, expected):
    assert sorted(map(str, (row[:-1] for row in result))) == sorted(
        map(str, (row[:-1] for row in expected))
    )
    assert sorted(row[-1] for row in result) == pytest.approx(
        sorted(row[-1] for row in expected), rel=1e-9
    )


def test_scores_each_token_once_from_preceding_tokens_in_same_document(random_model):
    sequences = [
        list(np.random.default_rng(length).integers(0, 5, length))
        for length in (7, 0, 1, 2, 3, 900, 6)
    ]
    expected = []
    for sequence in sequences:
        padded_ids = [5] * (ARCHITECTURE.overlap + 1) + sequence + [5]
        log_prob = 0.0
        for position in range(len(sequence) + 1):
            target = position + ARCHITECTURE.overlap + 1
            probs = next_token_probabilities(
                random_model,
                padded_ids[position - position % ARCHITECTURE.stride : target],
            )
            assert probs.sum() == pytest.approx(1)
            log_prob += math.log2(probs[padded_ids[target]])
        expected.append(log_prob)
    ids = np.concatenate(sequences)
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    assert random_model.log_probabilities(ids, offsets) == pytest.approx(expected)


def test_log_probabilities_are_stable_for_large_float32_logits(random_model):
    ids = np.array([0, 2, 2, 4, 1])
    offsets = np.array([0, 5])
    random_model._layers(random_model.weights).query[:] *= 40
    shifted_model = replace(
        random_model, weights=random_model.weights.astype(np.float32)
    )
    shifted_model._layers(shifted_model.weights).output[-1] += 500
    assert shifted_model.log_probabilities(ids, offsets) == pytest.approx(
        random_model.log_probabilities(ids, offsets), 1e-3
    )


def test_gradients_match_finite_differences(random_model):
    ids = np.array([0, 2, 2, 4, 1, 0, 0, 4, 2])
    offsets = np.array([0, 7, 9])
    row_indices, gradient = random_model.gradient(
        *Windows(ids, offsets, 5, ARCHITECTURE).batch(slice(None))
    )
    expected = np.zeros_like(random_model.weights)
    for index in np.ndindex(expected.shape):
        step = np.zeros_like(expected)
        step[index] = 1e-6
        model_minus, model_plus = (
            replace(random_model, weights=random_model.weights + sign * step)
            for sign in (-1, 1)
        )
        expected[index] = (
            model_minus.log_probabilities(ids, offsets)
            - model_plus.log_probabilities(ids, offsets)
        ).sum() / 2e-6
    assert gradient == pytest.approx(expected[row_indices], abs=1e-5)
    assert not np.delete(expected, row_indices, axis=0).any()


def test_query_matches_unigram_baseline_and_scores_every_row(spark, odd_corpus):
    rows = queries.language_model_scores(spark, odd_corpus.folder).collect()
    baseline = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in rows
    ]
    assert_same_scores(baseline, list(reference_unigram_scores(odd_corpus.documents)))
    assert all(
        row.held_out == is_held_out(row.doc_id) and -math.inf < row.score < 0
        for row in rows
    )
    assert len({round(row.score, 4) for row in rows if row.n_tokens == 1}) == 1


def test_baseline_is_unchanged_with_low_common_word_limit(
    spark, odd_corpus, codec, nothing_is_broadcast
):
    docs = with_conflicting_columns(queries.read(spark, odd_corpus.folder))
    corpus = Corpus(docs, codec, ~queries.is_held_out(col("doc_id")), common_words=300)
    scores_df = corpus.score(
        AttentionModel.from_counts(np.zeros(codec.size + 1), Architecture())
    )
    rows = scores_df.drop("is_learnt", "n_subwords", "score").collect()
    assert_same_scores(
        list(map(tuple, rows)), list(reference_unigram_scores(odd_corpus.documents))
    )


def test_training_improves_held_out_score_regardless_of_partitioning(
    spark, small_forum, codec
):
    docs = queries.read(spark, small_forum)
    held_out = queries.is_held_out(col("doc_id"))
    config = TrainingConfig(replica_tokens=200_000)
    corpus = Corpus(docs, codec, ~held_out)
    model = corpus.train(config)
    untrained_model = corpus.train(replace(config, learning_rate=0, phases=1))

    def compute_mean_score(eval_corpus, eval_model):
        scores_df = eval_corpus.score(eval_model).filter(held_out)
        return scores_df.agg(F.sum("score") / F.sum("n_subwords")).first()[0]

    assert (
        compute_mean_score(corpus, model)
        > compute_mean_score(corpus, untrained_model) + 0.15
    )
    retrained_model = Corpus(
        with_conflicting_columns(docs).repartition(5), codec, ~held_out
    ).train(config)
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-3)


def test_empty_training_set_yields_uniform_distribution(spark, codec):
    docs = documents(spark, [(1, "The"), (2, None)])
    corpus = Corpus(docs, codec, lit(False))
    uniform_log_prob = -math.log10(codec.size + 1)
    scores = corpus.score(corpus.train()).orderBy("doc_id").collect()
    assert [row.score for row in scores] == pytest.approx(
        [2 * uniform_log_prob, uniform_log_prob], abs=1e-5
    )
    assert [row[-4:] for row in scores] == [(2, 0, 0, 0.0), (1, 0, 0, 0.0)]

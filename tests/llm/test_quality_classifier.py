"""Test ordinal regression on data from a known distribution, and the quality classifier on held-out labels."""

import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    random_text,
    read_rows,
    with_conflicting_columns,
)
from threadmill.llm import queries
from threadmill.llm.ordinal import FitConfig, SparseRowMatrix, fit_ordinal
from threadmill.llm.quality_classifier import fit_quality_classifier, predict_quality
from threadmill.sources.tables import create_small_dataframe


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-2.0, -0.5, 0.5, 3.0])
    features = rng.normal(size=(20_000, 3))
    ratings = (
        np.searchsorted(
            thresholds, features @ weights + rng.logistic(size=len(features))
        )
        + 1
    )
    sparse_features = SparseRowMatrix(
        np.tile(np.arange(3), len(features)),
        features.ravel(),
        np.arange(len(features) + 1) * 3,
    )
    model = fit_ordinal(sparse_features, ratings, 3, FitConfig(learning_rate=0.5))
    assert list(model.grades) == [1, 2, 3, 4, 5]
    assert model.weights == pytest.approx(weights, abs=0.2)
    assert model.thresholds == pytest.approx(thresholds, abs=0.3)
    assert model.probabilities(sparse_features).sum(axis=1) == pytest.approx(1)


def test_rejects_low_quality_and_toxic_held_out_documents(spark, large_forum):
    predictions = {
        row.doc_id: row for row in queries.quality_grades(spark, large_forum).collect()
    }
    labels = read_rows(large_forum, "labels", "doc_id", "quality", "toxic")
    held_out = [
        (predictions[i], quality * (2 - toxic))
        for i, quality, toxic in labels
        if zlib.crc32(b"%d" % i) % 7 == 2
    ]
    junk_keep_rate, toxic_keep_rate, clean_keep_rate = (
        np.mean([row.kept for row, label in held_out if label == grade])
        for grade in range(3)
    )
    assert junk_keep_rate < 0.03 and toxic_keep_rate < 0.1 and clean_keep_rate > 0.98
    assert np.mean([abs(row.expected_grade - label) for row, label in held_out]) < 0.1


def test_edge_case_rows_get_valid_predictions(spark, odd_corpus):
    rows = queries.quality_grades(spark, odd_corpus.folder).collect()
    assert sorted(map(str, (row.doc_id for row in rows))) == sorted(
        str(doc_id) for doc_id, _ in odd_corpus.documents
    )
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 2 for row in rows
    )


def test_model_is_independent_of_partitioning_and_extra_columns(spark):
    docs = documents(
        spark,
        [
            (i, f"{random_text(i, 5)} {('poor', 'fair', 'fine')[i % 3]}")
            for i in range(300)
        ],
    )
    ratings_df = create_small_dataframe(
        spark, [(i, i % 3) for i in range(200)], "doc_id long, grade int"
    )
    conflicting_df = with_conflicting_columns(docs).repartition(5)
    model = fit_quality_classifier(docs, ratings_df, sample_rows=90)
    retrained_model = fit_quality_classifier(
        conflicting_df, ratings_df.repartition(3), sample_rows=90
    )
    assert np.array_equal(model.weights, retrained_model.weights)
    assert all(
        row.kept == (row.doc_id % 3 > 0) and row.Result == "mine"
        for row in predict_quality(conflicting_df, model, 1).collect()
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, None, True)), ([(1, 0), (1, None)], (0.0, 0.0, False))],
)
def test_handles_insufficient_ratings(spark, ratings, expected):
    docs = documents(spark, [(1, None)])
    model = fit_quality_classifier(
        docs, create_small_dataframe(spark, ratings, "doc_id long, grade int")
    )
    assert predict_quality(docs, model, 1).collect() == [(1, None, *expected)]

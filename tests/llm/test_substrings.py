"""Tests for repeated passage removal, checked against a brute-force index of all word windows."""

import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    random_text,
    sha256,
    with_conflicting_columns,
    words,
)
from threadmill.llm import queries, substrings


def reference_retained_words(rows, window_size):
    def get_windows(text):
        tokens = words(text)
        return [
            " ".join(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_windows(text), doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, window in enumerate(get_windows(text))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        yield doc_id, len(words(text)), len(removed), [
            word for i, word in enumerate(words(text)) if i not in removed
        ]


def test_removal_matches_brute_force(spark, odd_corpus):
    expected = [
        (*counts, sha256(" ".join(retained)))
        for *counts, retained in reference_retained_words(odd_corpus.documents, 50)
    ]
    assert sum(0 < removed < total for _, total, removed, _ in expected) > 1
    assert_same_rows(queries.repeated_passages(spark, odd_corpus.folder), expected)


@pytest.mark.parametrize(
    "bucket_bytes", [300, 1 << 20], ids=["heavy minimisers", "light minimisers"]
)
def test_removes_repeated_passages_from_skewed_corpus(
    spark, small_keys_are_hot, nothing_is_broadcast, bucket_bytes
):
    rng = random.Random(0)
    passage = random_text(0, 20)
    suffixes = [" ".join(rng.choices("ab", k=20)) for _ in range(240)]
    rows = [
        (i, f"{random_text(i, i % 7)} {passage if i % 3 == 0 else ''} {suffix}")
        for i, suffix in enumerate(suffixes)
    ]
    rows += [(1000 - i, random_text(999, 30)) for i in range(40)] + [
        (3, passage),
        (None, passage),
        (-1, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(5)
    deduplicated = substrings.remove_repeated_passages(
        docs, window=9, phrase_words=3, bucket_bytes=bucket_bytes
    ).collect()
    result = [
        (row.doc_id, row.n_words, row.n_removed, words(row.text))
        for row in deduplicated
    ]
    assert sorted(result, key=repr) == sorted(
        reference_retained_words(rows, 9), key=repr
    )
    assert {row.bucket for row in deduplicated} == {"mine"}


def test_preserves_text_outside_removed_passages(spark):
    rows = [
        (1, "a b c a b c"),
        (2, " é\n\na\tb  c\nend "),
        (3, "x a b c"),
        (4, None),
        (5, ""),
    ]
    deduplicated = substrings.remove_repeated_passages(
        documents(spark, rows), window=3, phrase_words=2
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [rows[0], (2, " é\n\nend "), (3, "x "), *rows[3:]],
    )


def test_distinguishes_windows_with_colliding_hashes(monkeypatch):
    monkeypatch.setattr(
        substrings,
        "_phrase_hashes",
        lambda tokens, length: np.zeros(len(tokens), np.uint64),
    )
    tokens = np.array([1, 2, 1, 3, 1, 2, 1, 3, 2, 1])
    starts = np.arange(0, 10, 2)
    assert list(
        substrings._min_doc_id_per_window(tokens, starts, np.array([7, 4, 5, 6, 9]), 2)
    ) == [5, 4, 5, 4, 9]

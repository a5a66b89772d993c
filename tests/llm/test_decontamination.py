"""Test benchmark decontamination against a brute-force sliding-window reference in Python."""

import re
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    lower,
    random_text,
    sha256,
    with_conflicting_columns,
)
from threadmill.llm import queries
from threadmill.llm.decontamination import (
    MatchConfig,
    find_contamination,
    drop_contaminated,
)


def reference_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_overlap(rows, benchmark):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        tokens = reference_words(text)
        for start in range(max(len(tokens) - 9, min(len(tokens), 1))):
            item_ids_by_ngram[tokens[start : start + 10]].add(str(item_id))
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        tokens = reference_words(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if matched_ids := item_ids_by_ngram.get(tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(tokens), len(hit_positions), len(item_ids), sha256(
            ",".join(sorted(item_ids))
        ), bool(hit_positions)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_overlap_matches_brute_force(spark, odd_corpus):
    expected = list(reference_overlap(odd_corpus.documents, odd_corpus.benchmark))
    assert 5 < sum(row[-1] for row in expected) < len(expected) / 2
    assert_same_rows(queries.benchmark_overlap(spark, odd_corpus.folder), expected)


def test_detects_edited_item_that_meets_containment_threshold(spark):
    item_words = random_text(1, 22).split()

    def replace_words(*positions):
        return " ".join(
            "changed" if position in positions else word
            for position, word in enumerate(item_words)
        )

    # Editing a middle word changes three of the twenty shingles; editing the first word changes only one.
    rows = [
        (1, f"so {replace_words(10)} on"),
        (2, replace_words(0, 10)),
        (3, replace_words(1, 10)),
        (4, " ".join(item_words[:-1])),
    ]
    matches_df = find_contamination(
        documents(spark, rows),
        items(spark, [(7, replace_words())]),
        MatchConfig(None, containment=0.8),
    )
    assert_same_rows(
        matches_df.select("doc_id", "spans.start", "n_hit", "item_ids"),
        [(1, [1], 22, [7]), (2, [0], 22, [7]), (3, [], 0, []), (4, [], 0, [])],
    )


def test_drops_contaminated_rows_and_preserves_clean_rows(spark, nothing_is_broadcast):
    item_text = random_text(1, 12)
    nine_words = " ".join(item_text.split()[:9])
    clean_rows = [
        (1, nine_words),
        (1, nine_words),
        (2, None),
        (None, "other"),
        (3, " ".join(reversed(item_text.split()))),
    ]
    rows = [
        *clean_rows,
        (1, f"Well: {item_text}!"),
        (None, item_text),
        *((doc_id, item_text) for doc_id in range(10, 60)),
    ]
    benchmark_df = with_conflicting_columns(items(spark, [(None, item_text)]))
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, rows)), benchmark_df
    )
    assert_same_rows(
        clean_df, [("mine",) * len(CONFLICTING_COLUMNS) + row for row in clean_rows]
    )


def test_match_config_rejects_zero_containment():
    with pytest.raises(ValueError):
        MatchConfig(containment=0)

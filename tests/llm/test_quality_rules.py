"""Test the rule cascade and check text metrics against a Python reference. Low-quality texts here are synthetic."""

import re
from collections import Counter

from pyspark.sql.functions import isnull, lit, raise_error

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    get_executed_plan,
    random_text,
    read_rows,
    with_conflicting_columns,
    words,
)
from threadmill.llm import queries, quality_rules, text_measures
from threadmill.llm.quality_rules import RuleEstimate, QualityRule


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * num_repeated_words > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_brute_force(spark, odd_corpus):
    verdicts_df = queries.quality_verdicts(spark, odd_corpus.folder)
    result = verdicts_df.toArrow()
    assert_same_rows(
        result.drop_columns("kept"),
        [(i, *reference_quality_metrics(text)) for i, text in odd_corpus.documents],
    )
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())
    assert not re.search("Python|Exchange", get_executed_plan(verdicts_df))


def test_hash_collisions_do_not_count_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(text_measures, "_POSITION_BITS", 62)
    text = f"{random_text(1, 40)} {random_text(1, 4)}"
    metric_col = text_measures.Text(lit(text), lit(text.split()))["n_repeat_words"]
    assert spark.range(1).select(metric_col).first()[0] == 8


def test_each_rule_rejects_text_that_violates_it(spark):
    tokens = random_text(1, 100).split()
    text_by_rule = {
        None: " ".join(tokens) + " idiot",
        "too_short": random_text(1, 49),
        "repeated_phrases": f"{random_text(1, 30)} {random_text(1, 30)}",
        "repeated_lines": " ".join(tokens) + "\nmenu" * 5,
        "odd_word_length": " ".join(word * 4 for word in tokens),
        "many_symbols": "# ".join(tokens),
        "few_letters": "1234 ".join(word[:4] for word in tokens),
        "shouting": " ".join(tokens).upper(),
        "bullet_lines": "\n- ".join(tokens),
        "cut_off_lines": "…\n".join(tokens),
        "insults": "Idiots, " + " ".join(tokens) + " moron!",
    }
    verdicts_df = quality_rules.apply_rules(
        documents(spark, list(enumerate(text_by_rule.values())))
    )
    assert_same_rows(
        verdicts_df.drop("text"),
        [(i, name, name is None) for i, name in enumerate(text_by_rule)],
    )


def test_verdicts_agree_with_quality_labels(spark, small_forum):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, small_forum).collect()
    }
    for doc_id, quality, toxic in read_rows(
        small_forum, "labels", "doc_id", "quality", "toxic"
    ):
        if not (quality and toxic):
            assert verdicts[doc_id].kept == (
                quality == 1 and not verdicts[doc_id].base_failed
            )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rare, costly, best = (
        QualityRule(name, isnull) for name in ("rare", "costly", "best")
    )
    estimates = [
        RuleEstimate(rare, 0.01, 0.1),
        RuleEstimate(costly, 0.9, 3.0),
        RuleEstimate(best, 0.2, 0.1),
    ]
    assert quality_rules.order_rules(estimates) == [best, costly, rare]

    docs = documents(
        spark, [(i, random_text(i, 10 if i % 4 else 60)) for i in range(2000)]
    )
    (estimate,) = quality_rules.estimate_rules(
        docs, [quality_rules.TOO_SHORT], sample_rows=400
    )
    assert 0.65 < estimate.rejection_rate < 0.85 and estimate.seconds > 0


def test_rules_short_circuit_after_first_rejection(spark, monkeypatch):
    raising_rule = QualityRule("trap", lambda text: raise_error(text.content).isNull())
    monkeypatch.setattr(
        quality_rules,
        "order_rules",
        lambda estimates: [quality_rules.TOO_SHORT, raising_rule],
    )
    assert (
        quality_rules.apply_rules(documents(spark, [(1, "short")]), rules=[])
        .first()
        .rejected_by
        == "too_short"
    )


def test_drop_rejected_preserves_valid_rows_and_columns(spark):
    valid_rows = [
        (1, random_text(1, 60)),
        (1, random_text(1, 60)),
        (None, random_text(2, 60)),
    ]
    valid_df = quality_rules.drop_rejected(
        with_conflicting_columns(documents(spark, [*valid_rows, (2, None), (3, "")]))
    )
    assert valid_df.columns == [*CONFLICTING_COLUMNS, "doc_id", "text"]
    assert_same_rows(
        valid_df, [("mine",) * len(CONFLICTING_COLUMNS) + row for row in valid_rows]
    )

"""Heuristic filters for low-quality text, applied as a cascade that short-circuits at the first failed rule.

Each rule's cost and rejection rate are estimated on a sample. The rules then run in descending order
of rejections per second, which minimizes cost for independent rules. The order never affects which
documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    regexp_count,
    size,
    struct,
    try_divide,
    when,
)

from threadmill.llm.columns import evaluate_once, text_or_empty, split_words
from threadmill.llm.steps import materialize_with_metrics, with_struct_fields
from threadmill.llm.text_measures import Text

# Common English insults. Pass your own list to ``make_blocklist_rule`` for other languages or a stricter policy.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

# Runtime differences between jobs below this value are measurement noise.
_MIN_COST_SECONDS = 0.005


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. A null result does not reject the text."""

    name: str
    rejects: Callable[[Text], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime, estimated on a sample."""

    rule: QualityRule
    rejection_rate: float
    seconds: float


def make_blocklist_rule(
    name: str, words: Sequence[str], min_matches: int = 2, min_ratio: float = 0.005
) -> QualityRule:
    """Build a rule that rejects texts whose blocklist matches reach both ``min_matches`` and ``min_ratio`` of the words.

    Matching is case-insensitive and allows a plural "s".
    """
    pattern = (
        r"\P{L}(?iu:" + "|".join(rf"\Q{word}\E" for word in words) + r")s?(?!\p{L})"
    )

    def should_reject(text: Text) -> Column:
        match_count = regexp_count(concat(lit(" "), text.content), lit(pattern))
        return match_count >= greatest(lit(min_matches), text["n_words"] * min_ratio)

    return QualityRule(name, should_reject)


# Thresholds follow Rae et al. (2021), "Scaling Language Models", where that paper has the same rule.
TOO_SHORT = QualityRule("too_short", lambda text: text["n_words"] < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda text: 2 * text["n_repeat_words"] > text["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule(
        "repeated_lines", lambda text: 2 * text["n_dup_lines"] > size(text.lines())
    ),
    QualityRule(
        "odd_word_length",
        lambda text: ~try_divide(text["word_chars"], text["n_words"]).between(3, 10),
    ),
    QualityRule("many_symbols", lambda text: text["n_symbols"] > 0.1 * text["n_words"]),
    QualityRule(
        "few_letters",
        lambda text: text.count_characters(r"[^\p{L}\p{M}\s]")
        > 0.4 * text["word_chars"],
    ),
    QualityRule(
        "shouting",
        lambda text: text.count_characters(r"\p{Lu}") > 0.5 * text["word_chars"],
    ),
    QualityRule("bullet_lines", lambda text: text.share_of_lines(r"^\s*[-*•]") > 0.9),
    QualityRule(
        "cut_off_lines",
        lambda text: text.share_of_lines(r"(?:\.\.\.|…)\s*$", last_characters=8) > 0.3,
    ),
    make_blocklist_rule("insults", INSULTS),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    with_measures: bool = False,
    sample_rows: int = 1000,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the name of the first rule the text fails, or null if it passes them all.

    ``with_measures`` also adds the :data:`~threadmill.llm.text_measures.MEASURES` columns, which the rules
    then reuse. If a text fails several rules, the one reported depends on measured runtimes. Rows are evaluated
    independently, so document ids and duplicates do not affect the result. Null or empty text has no words.
    """
    ordered_rules = order_rules(estimate_rules(docs, rules, with_measures, sample_rows))

    def evaluate_rules(text: Text) -> Column:
        rejected_by = coalesce(
            *(when(rule.rejects(text), rule.name) for rule in ordered_rules),
            lit(None).cast("string"),
        )
        return evaluate_once(
            rejected_by,
            lambda name: struct(
                *text.known(), name.alias("rejected_by"), name.isNull().alias("kept")
            ),
        )

    def evaluate_document(words: Column) -> Column:
        text = Text(text_or_empty(), words)
        if with_measures:
            return evaluate_once(
                text.all_measures(),
                lambda measures: evaluate_rules(Text(text.content, words, measures)),
            )
        return evaluate_rules(text)

    return with_struct_fields(
        docs, evaluate_once(split_words(text_or_empty()), evaluate_document)
    )


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 1000,
) -> DataFrame:
    """Return the documents that pass every rule, with their original columns."""
    evaluated_df = apply_rules(
        docs.select("text", struct("*").alias("row")), rules, sample_rows=sample_rows
    )
    return evaluated_df.filter("kept").select("row.*")


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Return the rules in descending order of rejections per second."""
    return [
        estimate.rule
        for estimate in sorted(
            estimates, key=lambda estimate: -estimate.rejection_rate / estimate.seconds
        )
    ]


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    with_measures: bool = False,
    sample_rows: int = 1000,
) -> list[RuleEstimate]:
    """Profile each rule separately on a random sample of about ``sample_rows`` documents.

    A rule's cost is its runtime minus that of a baseline job that only scans the sample. Rejection
    rates are smoothed so that rules with no rejections are still ordered by cost.
    """
    texts_df = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    prepared_df, text = texts_df.withColumn("words", split_words(col("text"))), Text(
        col("text"), col("words")
    )
    if with_measures:
        prepared_df = prepared_df.withColumn("measures", text.all_measures())
        text = Text(text.content, text.words, col("measures"))
    sample_df, metrics = materialize_with_metrics(prepared_df, size=count("*"))

    def profile_predicate(predicate: Column) -> tuple[int, float]:
        totals_df = sample_df.coalesce(1).agg(
            count_if(predicate), F.sum(octet_length("text") + size("words"))
        )
        start_time = time.perf_counter()
        return totals_df.collect()[0][0], time.perf_counter() - start_time

    baseline_seconds = min(profile_predicate(lit(False))[1] for _ in range(2))
    results = [profile_predicate(rule.rejects(text)) for rule in rules]
    return [
        RuleEstimate(
            rule,
            (rejected_count + 0.5) / (metrics["size"] + 1),
            max(seconds - baseline_seconds, _MIN_COST_SECONDS),
        )
        for rule, (rejected_count, seconds) in zip(rules, results)
    ]

"""Suggest tags for a question based on its text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    col,
    collect_list,
    desc,
    explode,
    inline,
    struct,
)

from threadmill.functions.dates import start_of_day
from threadmill.functions.posts import is_question, parse_distinct_tags
from threadmill.functions.text import question_words
from threadmill.operators.frames import union_all
from threadmill.operators.ranking import top_k_per_group
from threadmill.operators.skew import hot_keys_of, lookup_join
from threadmill.sources.workspace import materialize_and_measure

# Words and tags are never empty, so the empty string is a safe wildcard in the counts table.
_WILDCARD = ""

# Pseudo-count of untagged questions per word, so a single chance co-occurrence does not create a strong rule.
_SMOOTHING = 2


def suggest_tags(
    posts: DataFrame, cutoff: date, k: int = 3, min_evidence: float = 0.1
) -> DataFrame:
    """Return ``(question_id, position, tag)`` with the top ``k`` tags per question asked on or after ``cutoff``.

    Learns word-to-tag association rules from earlier questions. A rule's evidence is its confidence
    minus the tag's base rate, and a tag's score is the sum of squared evidence over the question's
    words. Rules with evidence below ``min_evidence`` are dropped as noise, which also filters out
    stop words in any language. Ties, including those between tags with no evidence, go to the more
    frequent tag.
    """
    questions = posts.filter(is_question()).withColumn(
        "words", array_distinct(question_words())
    )
    is_training = col("creation_date") < start_of_day(cutoff)

    # Count questions per (word, tag), per word, per tag and overall in a single pass.
    counts, metrics = materialize_and_measure(
        questions.filter(is_training & (array_size(parse_distinct_tags("tags")) > 0))
        .select(
            "words",
            explode(array_append(parse_distinct_tags("tags"), _WILDCARD)).alias("tag"),
        )
        .select("tag", explode(array_append("words", _WILDCARD)).alias("word"))
        .groupBy("word", "tag")
        .count(),
        total=F.max("count"),
        hot_words=hot_keys_of("word"),
        hot_tags=hot_keys_of("tag"),
    )
    is_word = col("word") != _WILDCARD
    is_tag = col("tag") != _WILDCARD
    word_counts = counts.filter(is_word & ~is_tag).select(
        "word", col("count").alias("with_word")
    )
    tag_counts = counts.filter(is_tag & ~is_word).select(
        "tag", col("count").alias("with_tag")
    )

    confidence = col("count") / (col("with_word") + _SMOOTHING)
    candidate_rules = lookup_join(
        counts.filter(is_word & is_tag),
        word_counts,
        "word",
        hot_keys=metrics["hot_words"],
    )
    rules = (
        lookup_join(
            candidate_rules.filter(confidence >= min_evidence),
            tag_counts,
            "tag",
            hot_keys=metrics["hot_tags"],
        )
        .select(
            "word",
            "tag",
            "with_tag",
            (confidence - col("with_tag") / (metrics["total"] or 1)).alias("evidence"),
        )
        .filter(col("evidence") >= min_evidence)
    )

    holdout = questions.filter(~is_training).withColumnRenamed("id", "question_id")
    matched_rules = lookup_join(
        holdout.select("question_id", explode("words").alias("word")), rules, "word"
    )
    top_tags = (
        tag_counts.orderBy(desc("with_tag"), "tag")
        .limit(k)
        .agg(collect_list(struct("tag", "with_tag")))
    )
    fallbacks = holdout.select("question_id", top_tags.scalar().alias("tags")).select(
        "question_id", inline("tags")
    )

    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    scores = (
        union_all([matched_rules, fallbacks])
        .groupBy("question_id", "tag", "with_tag")
        .agg(F.sum(F.pow("evidence", 2).cast("decimal(8, 7)")).alias("score"))
    )
    suggestions = top_k_per_group(
        scores, ["question_id"], [desc("score"), desc("with_tag"), "tag"], k
    )
    return suggestions.select("question_id", "position", "tag")

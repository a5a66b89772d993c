"""Tag co-occurrence and frequent itemset reports. Tags are deduplicated within each question."""

from __future__ import annotations

from fractions import Fraction
from math import ceil
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from threadmill.functions.posts import is_question, parse_distinct_tags
from threadmill.operators.skew import hot_keys_of, lookup_join
from threadmill.sources.workspace import materialize_and_measure

# Tags are never empty, so the empty string is a safe sentinel for "any tag" in a table of counts.
_WILDCARD_TAG = ""

# Pair generation is split across tasks for questions with more tags than this.
_TAGS_PER_BLOCK = 32


class TagCounts(NamedTuple):
    """Question counts per tag pair and per tag, plus the total number of tagged questions.

    ``pairs`` is ``(tag_a, tag_b, questions)`` with ``tag_a < tag_b``, and ``singles`` is
    ``(tag, questions)``. ``hubs`` lists the hot keys: tags that appear in enough pairs to skew a join.
    """

    pairs: DataFrame
    singles: DataFrame
    tagged: int
    hubs: list[str]


def _get_question_tag_sets(posts: DataFrame) -> DataFrame:
    return (
        posts.filter(is_question())
        .select(sort_array(parse_distinct_tags("tags")).alias("tags"))
        .filter(size("tags") > 0)
    )


def count_tags(posts: DataFrame) -> TagCounts:
    """Count tag pairs, individual tags and tagged questions in one scan.

    Each tag is paired only with those after it in the question's tag array. Identical arrays are
    pre-aggregated, and long ones are split into blocks. There is no join, so even a tag on a third of
    all questions does not cause skew.
    """
    tag_a = col("tag_a")
    tag_b = col("tag_b")
    tags = col("tags")
    block_start = col("first")
    paired_tags = when(tag_a == _WILDCARD_TAG, tags).otherwise(
        F.slice(tags, block_start + col("place") + 1, size(tags))
    )
    counts, metrics = materialize_and_measure(
        _get_question_tag_sets(posts)
        .select(array_prepend(tags, _WILDCARD_TAG).alias("tags"))
        .withColumn(
            "first", explode(sequence(lit(1), size(tags), lit(_TAGS_PER_BLOCK)))
        )
        .groupBy(tags, block_start)
        .count()
        .select(
            "*",
            posexplode(F.slice(tags, block_start, _TAGS_PER_BLOCK)).alias(
                "place", "tag_a"
            ),
        )
        .select("count", tag_a, explode(paired_tags).alias("tag_b"))
        .groupBy(tag_a, tag_b)
        .agg(F.sum("count").alias("questions")),
        tagged=zeroifnull(F.max("questions")),
        hot_a=hot_keys_of("tag_a"),
        hot_b=hot_keys_of("tag_b"),
    )
    tag_counts = counts.filter(
        (tag_a == _WILDCARD_TAG) & (tag_b != _WILDCARD_TAG)
    ).select(tag_b.alias("tag"), "questions")
    return TagCounts(
        counts.filter(tag_a != _WILDCARD_TAG),
        tag_counts,
        metrics["tagged"],
        [*metrics["hot_a"], *metrics["hot_b"]],
    )


def compute_tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Return ``(tag_a, tag_b, questions, lift)``. Lift is the observed count divided by the count expected by chance."""
    pair_counts, tag_counts, num_tagged_questions, hot_tags = count_tags(posts)
    pair_counts = lookup_join(
        pair_counts, tag_counts.toDF("tag_a", "with_a"), "tag_a", hot_keys=hot_tags
    )
    pair_counts = lookup_join(
        pair_counts, tag_counts.toDF("tag_b", "with_b"), "tag_b", hot_keys=hot_tags
    )
    expected_count = col("with_a").cast("double") * col("with_b") / num_tagged_questions
    return pair_counts.select(
        "tag_a", "tag_b", "questions", (col("questions") / expected_count).alias("lift")
    )


def find_frequent_tag_sets(
    posts: DataFrame, min_support: Fraction = Fraction(1, 1000), min_questions: int = 2
) -> DataFrame:
    """Find all frequent itemsets of two or more tags using parallel FP-growth.

    Returns ``(tag_set, set_size, questions, support)``, with the set formatted as ``<a><b>`` and
    support measured over questions that have at least one tag.
    """
    # FP-growth makes three passes, so materialize the parsed tags first.
    transactions, metrics = materialize_and_measure(
        _get_question_tag_sets(posts), tagged=count("*")
    )
    num_tagged_questions = metrics["tagged"]
    min_count = max(min_questions, ceil(min_support * num_tagged_questions))
    # FP-growth converts the support fraction back to a count; subtracting 0.5 avoids rounding errors.
    adjusted_support = min(1.0, (min_count - 0.5) / max(num_tagged_questions, 1))
    itemsets = (
        FPGrowth(itemsCol="tags", minSupport=adjusted_support)
        .fit(transactions)
        .freqItemsets
    )
    return itemsets.filter((size("items") >= 2) & (col("freq") >= min_count)).select(
        concat(lit("<"), array_join(sort_array("items"), "><"), lit(">")).alias(
            "tag_set"
        ),
        size("items").alias("set_size"),
        col("freq").alias("questions"),
        (col("freq") / num_tagged_questions).alias("support"),
    )

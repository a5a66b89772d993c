"""Detect subject areas (communities of co-occurring tags) and use them to recommend tags to answerers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from threadmill.functions.dates import start_of_day
from threadmill.functions.posts import is_question, parse_distinct_tags
from threadmill.graph.communities import find_communities
from threadmill.operators.ranking import top_k_per_group, with_running_totals
from threadmill.operators.skew import hot_keys_of, lookup_join
from threadmill.reports.subjects import get_answers_by_tag
from threadmill.sources.workspace import materialize, materialize_and_measure

# Tags are never empty, so this sentinel cannot collide with a real area name.
_GLOBAL_AREA = ""

# Up to this many tags (the forums' per-question limit), a clique has at most twice the edges of a star.
_MAX_CLIQUE_SIZE = 5


def _count_tag_sets(posts: DataFrame) -> DataFrame:
    """Return ``(tags, questions)`` with the question count for each distinct tag set."""
    tag_sets = posts.filter(is_question()).select(
        sort_array(parse_distinct_tags("tags")).alias("tags")
    )
    return tag_sets.groupBy("tags").agg(count("*").alias("questions"))


def _build_tag_edges(tag_sets: DataFrame) -> DataFrame:
    """Build ``(source, target, weight)`` co-occurrence edges, with an edge count linear in tag occurrences.

    A small tag set forms a clique. A larger one forms a star around a synthetic hub node whose name
    cannot collide with a tag. Each hub edge gives its tag the same weighted degree as the largest clique.
    """
    tags = col("tags")
    is_clique = size("tags") <= _MAX_CLIQUE_SIZE
    with_hubs = tag_sets.withColumn("hub", array(concat(lit("><"), xxhash64(tags))))
    targets = when(
        is_clique, F.slice(tags, col("place") + 2, _MAX_CLIQUE_SIZE)
    ).otherwise(col("hub"))
    weight = col("questions") * when(is_clique, 1).otherwise(_MAX_CLIQUE_SIZE - 1)
    sources = with_hubs.select("*", posexplode(tags).alias("place", "source"))
    edges = sources.select(
        "source", explode(targets).alias("target"), weight.alias("weight")
    )
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _with_areas(tag_stats: DataFrame, tag_sets: DataFrame) -> DataFrame:
    """Add each tag's ``area``. A tag that never co-occurs with another forms its own area."""
    communities = find_communities(_build_tag_edges(tag_sets)).toDF("tag", "area")
    return tag_stats.join(communities, "tag", "left").withColumn(
        "area", coalesce("area", "tag")
    )


def detect_tag_communities(posts: DataFrame) -> DataFrame:
    """Return ``(tag, questions, community, community_size)`` for every tag used on a question.

    A community is named after its most used tag, and its size is its number of tags.
    """
    tag_sets = materialize(_count_tag_sets(posts))
    counts = (
        tag_sets.withColumn("tag", explode("tags"))
        .groupBy("tag")
        .agg(F.sum("questions").alias("questions"))
    )
    tags, metrics = materialize_and_measure(
        _with_areas(counts, tag_sets), large=hot_keys_of("area")
    )
    areas = tags.groupBy("area").agg(
        min_by("tag", struct(-col("questions"), "tag")).alias("community"),
        count("*").alias("community_size"),
    )
    return lookup_join(tags, areas, "area", hot_keys=metrics["large"]).drop("area")


def recommend_tags(
    posts: DataFrame, cutoff: date, k: int = 5, prior_weight: float = 3.0
) -> DataFrame:
    """Return ``(user_id, position, tag)`` with each answerer's top ``k`` tags they have not answered in.

    Uses only answers from before ``cutoff``. A tag's score is the user's answer count in the tag's
    subject area times the tag's share of that area. The whole forum is an extra global area in which
    every user has a pseudo-count of ``prior_weight`` answers, so every tag has a score. The higher
    of the two scores is used.

    Avoids a cross join of users and tags. Tag ranking within an area is the same for all users, so
    for a user who has answered in n of its tags, the top ``k`` new ones are among the first ``n + k``.
    Scoring only those candidates gives the same result as scoring all tags.
    """
    train_posts = posts.filter(col("creation_date") < start_of_day(cutoff))
    user_tags, metrics = materialize_and_measure(
        get_answers_by_tag(posts, train_posts)
        .groupBy("user_id", "tag")
        .agg(count("*").alias("answers")),
        hot_tags=hot_keys_of("tag"),
    )
    popularity = user_tags.groupBy("tag").agg(F.sum("answers").alias("popularity"))
    ranked_tags = materialize(
        _rank_tags_by_area(_with_areas(popularity, _count_tag_sets(train_posts)))
    )

    is_global = col("area") == _GLOBAL_AREA
    candidate_ranks = sequence(lit(1), col("known").cast("int") + k)
    candidates = (
        lookup_join(
            user_tags,
            ranked_tags.filter(~is_global).select("tag", "area"),
            "tag",
            hot_keys=metrics["hot_tags"],
        )
        .withColumn("area", _explode_own_and_global_area())
        .groupBy("user_id", "area")
        .agg(
            when(is_global, prior_weight).otherwise(F.sum("answers")).alias("interest"),
            count("*").alias("known"),
        )
        .select("user_id", "area", "interest", explode(candidate_ranks).alias("place"))
    )
    scores = (
        lookup_join(candidates, ranked_tags, ["area", "place"])
        .groupBy("user_id", "tag")
        .agg(F.max(col("interest") * col("share")).alias("score"))
        .join(user_tags, ["user_id", "tag"], "left_anti")
    )
    return top_k_per_group(scores, ["user_id"], [desc("score"), "tag"], k).select(
        "user_id", "position", "tag"
    )


def _explode_own_and_global_area() -> Column:
    return explode(array("area", lit(_GLOBAL_AREA)))


def _rank_tags_by_area(popularity: DataFrame) -> DataFrame:
    """Return ``(area, tag, place, share)``. The global area contains every tag, so ranking is spread across tasks."""
    area_tags = popularity.withColumn("area", _explode_own_and_global_area())
    area_tags, metrics = materialize_and_measure(area_tags, hot=hot_keys_of("area"))
    ranked = with_running_totals(
        area_tags, ["area"], [desc("popularity"), "tag"], place=lit(1)
    )
    totals = area_tags.groupBy("area").agg(F.sum("popularity").alias("total"))
    share = (col("popularity") / col("total")).alias("share")
    return lookup_join(ranked, totals, "area", hot_keys=metrics["hot"]).select(
        "area", "tag", "place", share
    )

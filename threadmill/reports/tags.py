"""Tag popularity reports, based on counts stored in the tags table and counts recomputed from posts.

A *use* is one element of a post's parsed tag string. To match the definition of the stored counts,
all post types are included, tags are matched exactly, and duplicate tags within a post each count.
"""

from __future__ import annotations

from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from threadmill.functions.dates import utc_day, utc_year, within_days
from threadmill.functions.posts import parse_tags
from threadmill.operators.frames import deduplicate_column_names

TOP_TAGS_LIMIT = 15
TREND_TAGS_LIMIT = 5


def with_tag_lists(posts: DataFrame) -> DataFrame:
    """Add a ``tags_split`` column containing the tag string parsed into an array."""
    return posts.withColumn("tags_split", parse_tags("tags"))


def _explode_post_tags(posts: DataFrame, *extra_cols: Column) -> DataFrame:
    return posts.filter(col("tags").isNotNull()).select(
        *extra_cols, explode(parse_tags("tags")).alias("tag")
    )


def _count_tag_uses(posts: DataFrame) -> DataFrame:
    return _explode_post_tags(posts).groupBy("tag").agg(count("*").alias("uses"))


def _get_most_used_tags(tags: DataFrame, k: int) -> DataFrame:
    return (
        tags.select("tag_name", "count")
        .orderBy(desc("count"), asc_nulls_last("tag_name"))
        .limit(k)
    )


def _get_top_tag_uses(
    posts: DataFrame, tags: DataFrame, k: int, *extra_cols: Column
) -> DataFrame:
    top_tags = _get_most_used_tags(tags, k).select(col("tag_name").alias("tag"))
    return _explode_post_tags(posts, *extra_cols).join(
        broadcast(top_tags), "tag", "left_semi"
    )


def get_top_tags(tags: DataFrame, k: int = TOP_TAGS_LIMIT) -> DataFrame:
    """Return the top ``k`` tags by stored count, sorted in ascending order for bar charts."""
    return _get_most_used_tags(tags, k).orderBy("count", desc_nulls_first("tag_name"))


def count_tag_uses_by_day(posts: DataFrame) -> DataFrame:
    """Return ``(creation_date, tag, count)`` for each tag and each day on which it was used."""
    return (
        _explode_post_tags(posts, utc_day("creation_date").alias("creation_date"))
        .groupBy("creation_date", "tag")
        .count()
    )


def count_top_tag_uses_by_day(
    posts: DataFrame, tags: DataFrame, k: int = TREND_TAGS_LIMIT
) -> DataFrame:
    """Count daily uses of the top ``k`` tags in the tags table, newest first."""
    uses = _get_top_tag_uses(
        posts, tags, k, utc_day("creation_date").alias("creation_date")
    )
    return (
        uses.groupBy("creation_date", "tag")
        .count()
        .orderBy(desc("creation_date"), "tag")
    )


def count_top_tag_uses(
    posts: DataFrame, tags: DataFrame, k: int = TREND_TAGS_LIMIT
) -> DataFrame:
    """Return ``(tag, total)`` for the top ``k`` tags in the tags table, with totals recomputed from posts."""
    return (
        _get_top_tag_uses(posts, tags, k).groupBy("tag").agg(count("*").alias("total"))
    )


def count_top_tag_uses_by_year(
    posts: DataFrame, tags: DataFrame, k: int = TREND_TAGS_LIMIT
) -> DataFrame:
    """Return ``(creation_year, tag, count)`` for the top ``k`` tags in the tags table.

    Posts with no creation date are grouped under a null year.
    """
    uses = _get_top_tag_uses(
        posts, tags, k, utc_year("creation_date").alias("creation_year")
    )
    return uses.groupBy("creation_year", "tag").count()


def get_top_tag_names(tags: DataFrame, k: int = TREND_TAGS_LIMIT) -> list[str]:
    """Return the distinct non-null names of the top ``k`` tags in the tags table, in code point order."""
    return sorted(
        {row.tag_name for row in _get_most_used_tags(tags, k).collect()} - {None}
    )


def pivot_tags_by_year(posts: DataFrame, tag_names: list[str]) -> DataFrame:
    """Pivot usage counts into one row per ``creation_year``, ascending, and one column per given tag.

    The count is null when a tag was unused that year. Columns are named after their tags. Spark column
    names are case-insensitive, so a tag that would collide with an earlier column gets a trailing underscore.
    """
    uses = _explode_post_tags(
        posts, utc_year("creation_date").alias("creation_year")
    ).filter(col("tag").isin(tag_names))
    count_exprs = [F.sum(when(col("tag") == name, 1)) for name in tag_names]
    pivoted = (
        uses.groupBy("creation_year").agg(*count_exprs)
        if tag_names
        else uses.select("creation_year")
    )
    return pivoted.orderBy("creation_year").toDF(
        *deduplicate_column_names(["creation_year", *tag_names])
    )


def to_numbered_columns(
    pivoted: DataFrame, tag_names: list[str], num_tags: int = TREND_TAGS_LIMIT
) -> DataFrame:
    """Convert the output of :func:`pivot_tags_by_year` to a fixed schema: ``tag_1, count_1, tag_2, ...``."""
    count_cols = [f"count_{position}" for position in range(1, len(tag_names) + 1)]
    columns = []
    for position, name, count_col in zip_longest(
        range(1, num_tags + 1), tag_names, count_cols
    ):
        use_count = col(count_col) if count_col else lit(None)
        columns += [
            lit(name).cast("string").alias(f"tag_{position}"),
            use_count.cast("bigint").alias(f"count_{position}"),
        ]
    return (
        pivoted.toDF("creation_year", *count_cols)
        .select("creation_year", *columns)
        .orderBy("creation_year")
    )


def reconcile_tag_counts(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Compare each stored count in the tags table with the count recomputed from posts."""
    return (
        tags.select(
            col("id").alias("tag_id"),
            col("tag_name").alias("tag"),
            col("count").alias("stored_count"),
        )
        .join(_count_tag_uses(posts), "tag", "left")
        .select("tag_id", "tag", "stored_count", zeroifnull("uses").alias("post_count"))
        .withColumn("matches", col("stored_count").eqNullSafe(col("post_count")))
    )


def find_unlisted_tags(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``(tag, uses, likely_tag)`` for tags that appear on posts but are missing from the tags table.

    ``likely_tag`` is the most used name in the tags table that matches after trimming and lowercasing, if any.
    """
    known_tags = tags.filter(col("tag_name").isNotNull()).select(
        col("tag_name").alias("tag"), "count"
    )
    normalized_tag = lower(trim("tag"))
    most_used_tag = min_by("tag", struct(-col("count").cast("bigint"), "tag"))
    return (
        _count_tag_uses(posts)
        .join(known_tags.select("tag").distinct(), "tag", "left_anti")
        .withColumn("spelling", normalized_tag)
        .join(
            known_tags.groupBy(normalized_tag.alias("spelling")).agg(
                most_used_tag.alias("likely_tag")
            ),
            "spelling",
            "left",
        )
        .select("tag", "uses", "likely_tag")
    )


def tag_totals_in_period(
    posts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count tag uses on posts created in an inclusive date range, returning ``(tag, sum)``."""
    posts_in_period = posts.filter(
        within_days(col("creation_date"), start_date, end_date)
    )
    return _count_tag_uses(posts_in_period).withColumnRenamed("uses", "sum")


def top_tags_in_period(
    posts: DataFrame, start_date: date, end_date: date, k: int = TOP_TAGS_LIMIT
) -> DataFrame:
    """Return the ``k`` most used tags in an inclusive date range, sorted in ascending order for bar charts."""
    totals = tag_totals_in_period(posts, start_date, end_date)
    return totals.orderBy(desc("sum"), "tag").limit(k).orderBy("sum", desc("tag"))

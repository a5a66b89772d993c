"""Data quality audits for a snapshot. Ingestion keeps the exported data as is, so these report its issues."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from threadmill.functions.posts import DOWN_VOTE, UP_VOTE, is_answer, is_vote
from threadmill.operators.frames import union_all, union_labelled
from threadmill.sources.tables import Tables, create_small_dataframe

# Maps each stored post counter to the column that holds its recomputed value.
_RECOUNT_COLUMNS = {
    "score": "recounted_score",
    "comment_count": "recounted_comments",
    "answer_count": "recounted_answers",
}


class ForeignKey(NamedTuple):
    """A column that references the ``id`` column of the ``target`` table."""

    table_name: str
    column_name: str
    target: str


FORUM_FOREIGN_KEYS = (
    ForeignKey("posts", "parent_id", "posts"),
    ForeignKey("posts", "accepted_answer_id", "posts"),
    ForeignKey("posts", "owner_user_id", "users"),
    ForeignKey("posts", "last_editor_user_id", "users"),
    ForeignKey("comments", "post_id", "posts"),
    ForeignKey("comments", "user_id", "users"),
    ForeignKey("votes", "post_id", "posts"),
    ForeignKey("votes", "user_id", "users"),
    ForeignKey("post_history", "post_id", "posts"),
    ForeignKey("post_history", "user_id", "users"),
    ForeignKey("post_links", "post_id", "posts"),
    ForeignKey("post_links", "related_post_id", "posts"),
    ForeignKey("tags", "excerpt_post_id", "posts"),
    ForeignKey("tags", "wiki_post_id", "posts"),
    ForeignKey("badges", "user_id", "users"),
)


def find_duplicate_ids(tables: Tables) -> DataFrame:
    """Return ``(table_name, id, copies)`` for every id that appears more than once in a table."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        id_counts = df.groupBy("id").agg(count("*").alias("copies"))
        return id_counts.filter(col("copies") > 1).withColumn(
            "id", col("id").cast("string")
        )

    return union_labelled({name: find_duplicates(df) for name, df in tables.items()})


def count_dangling_references(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FORUM_FOREIGN_KEYS
) -> DataFrame:
    """Count non-null rows, dangling rows and distinct dangling values per foreign key.

    References are pre-aggregated to avoid join skew, so a post with a third of all votes is one row
    in the join. Each target table's ids are shuffled once for all foreign keys that reference it.
    """
    target_tables = sorted({fk.target for fk in foreign_keys})

    def build_reference(fk: ForeignKey) -> Column:
        """Build a struct with the referenced id. A string matches an id only in its canonical decimal form."""
        id_col = col(fk.column_name).try_cast("bigint")
        text_col = lit(None).cast("string")
        if dict(tables[fk.table_name].dtypes)[fk.column_name] == "string":
            text_col = col(fk.column_name)
            id_col = when(id_col.cast("string") == text_col, id_col)
        return struct(
            id_col.alias("id"),
            text_col.alias("text"),
            lit(foreign_keys.index(fk)).alias("key"),
            lit(target_tables.index(fk.target)).alias("target"),
        )

    references = union_all(
        tables[name].select(
            inline(
                array(
                    *(
                        build_reference(fk)
                        for fk in foreign_keys
                        if fk.table_name == name
                    )
                )
            )
        )
        for name in sorted({fk.table_name for fk in foreign_keys})
    ).dropna(how="all", subset=["id", "text"])
    target_ids = union_all(
        tables[name].select("id", lit(index).alias("target"))
        for index, name in enumerate(target_tables)
    )

    is_dangling = col("found").isNull()
    totals = (
        references.groupBy("id", "text", "key", "target")
        .agg(count("*").alias("rows"))
        .join(
            target_ids.distinct().withColumn("found", lit(True)),
            ["id", "target"],
            "left",
        )
        .groupBy("key")
        .agg(
            F.sum("rows").alias("filled_rows"),
            F.sum(when(is_dangling, col("rows"))).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_values"),
        )
    )
    fk_metadata = create_small_dataframe(
        target_ids.sparkSession,
        [(index, *fk) for index, fk in enumerate(foreign_keys)],
        "key int, table_name string, column_name string, target string",
    )
    return fk_metadata.join(totals, "key", "left").drop("key").fillna(0)


def find_stale_post_counters(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return posts whose stored score, comment count or answer count differs from the recomputed value.

    Null counters are treated as 0. Votes and comments are deduplicated before counting.
    """
    scoring_votes = (
        votes.filter(is_vote(UP_VOTE, DOWN_VOTE))
        .select("id", "post_id", "vote_type_id")
        .distinct()
    )
    counter_deltas = [
        scoring_votes.select(
            "post_id", when(is_vote(UP_VOTE), 1).otherwise(-1).alias("recounted_score")
        ),
        comments.select("id", "post_id")
        .distinct()
        .select("post_id", lit(1).alias("recounted_comments")),
        posts.filter(is_answer()).select(
            col("parent_id").alias("post_id"), lit(1).alias("recounted_answers")
        ),
    ]
    sum_exprs = (F.sum(name).alias(name) for name in _RECOUNT_COLUMNS.values())
    recounts = union_all(counter_deltas).groupBy("post_id").agg(*sum_exprs)

    stored_counters = array(
        *(zeroifnull(name).cast("bigint") for name in _RECOUNT_COLUMNS)
    )
    return (
        posts.select(col("id").alias("post_id"), *_RECOUNT_COLUMNS)
        .join(recounts, "post_id", "left")
        .fillna(0, subset=list(_RECOUNT_COLUMNS.values()))
        .filter(stored_counters != array(*_RECOUNT_COLUMNS.values()))
        .select(
            "post_id", *(name for pair in _RECOUNT_COLUMNS.items() for name in pair)
        )
    )

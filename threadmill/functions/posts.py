"""Type codes, predicates and tag parsing for forum exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    regexp_replace,
    split,
)

# posts.post_type_id
QUESTION = 1
ANSWER = 2

# votes.vote_type_id
UP_VOTE = 2
DOWN_VOTE = 3
FAVORITE_VOTE = 5
BOUNTY_OFFER = 8

# post_links.link_type_id
DUPLICATE_LINK = 3

# badges.class
BADGE_CLASSES = {"gold": 1, "silver": 2, "bronze": 3}

# post_history.post_history_type_id by the field it sets: initial version, edit, rollback
HISTORY_TYPES = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}
EDIT_TYPES = (4, 5, 6, 7, 8, 9)
POST_CLOSED = 10
POST_REOPENED = 11


def is_question() -> Column:
    """Check whether a post is a question."""
    return col("post_type_id") == QUESTION


def is_answer() -> Column:
    """Check whether a post is an answer."""
    return col("post_type_id") == ANSWER


def is_vote(*vote_types: int) -> Column:
    """Check whether a vote has one of the given types."""
    return col("vote_type_id").isin(*vote_types)


def revises(*fields: str) -> Column:
    """Check whether a history row sets one of the given fields: title, body or tags."""
    return col("post_history_type_id").isin(
        [type_id for field in fields for type_id in HISTORY_TYPES[field]]
    )


def parse_tags(tags: Column | str) -> Column:
    """Parse ``<a><b>`` into ``[a, b]``, preserving order, duplicates and empty tags. Null input returns null."""
    # Use \z because $ would also match before a trailing newline.
    return split(regexp_replace(tags, r"^<|>\z", ""), "><")


def parse_distinct_tags(tags: Column | str) -> Column:
    """Parse a tag string into its distinct, non-empty tags. Null input returns null."""
    return array_distinct(array_remove(parse_tags(tags), ""))

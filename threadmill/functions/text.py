"""Tokenization of post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

_MARKUP = r"<[^<>]*+>|&#?\w++;"
_WORD = r"[\p{L}\p{N}]++"


def question_words() -> Column:
    """Tokenize a post's title and body into lowercase words, stripping HTML from the body."""
    text = concat_ws(" ", "title", regexp_replace("body", _MARKUP, " "))
    return regexp_extract_all(lower(text), lit(_WORD), 0)

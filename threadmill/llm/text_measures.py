"""Text measures used by quality rules, implemented as row-level column expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract_all,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from threadmill.llm.columns import (
    WORD_PATTERN,
    covered_length,
    get_words_from,
    indices,
    evaluate_once,
)

_PHRASE_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class Text:
    """A text column and its words.

    ``text[name]`` returns one of the :data:`MEASURES`, read from the precomputed ``measures`` struct if given.
    """

    content: Column
    words: Column
    measures: Column | None = None

    def __getitem__(self, name: str) -> Column:
        return (
            MEASURES[name](self).cast("long")
            if self.measures is None
            else self.measures[name]
        )

    def all_measures(self) -> Column:
        """Return a struct of all measures."""
        return struct(*(self[name].alias(name) for name in MEASURES))

    def known(self) -> list[Column]:
        """Return the precomputed measures, if any, as aliased columns."""
        return (
            []
            if self.measures is None
            else [self[name].alias(name) for name in MEASURES]
        )

    def lines(self) -> Column:
        """Return the lines that contain at least one word."""
        return F.filter(
            split(self.content, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )

    def share_of_lines(
        self, pattern: str, last_characters: int | None = None
    ) -> Column:
        """Return the fraction of lines matching ``pattern``, optionally only within ``last_characters`` of the end."""

        def matches(line: Column) -> Column:
            return (
                right(line, lit(last_characters)) if last_characters else line
            ).rlike(pattern)

        return evaluate_once(
            self.lines(),
            lambda lines: try_divide(size(F.filter(lines, matches)), size(lines)),
        )

    def count_characters(self, character_class: str) -> Column:
        """Count the code points that match a regex character class."""
        return length(
            array_join(
                regexp_extract_all(self.content, lit(f"{character_class}+"), 0), ""
            )
        )


def _count_words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. Integers are far cheaper to sort than strings, so hashes packed
    with their positions are sorted first, and only trigrams with duplicate hashes are compared as text.
    """

    def pack_hash_and_position(start: Column) -> Column:
        return shiftleft(
            xxhash64(*get_words_from(words, start, _PHRASE_WORDS)), _POSITION_BITS
        ).bitwiseOR(start)

    def get_phrase_and_span(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        span = struct(start.alias("start"), (start + _PHRASE_WORDS).alias("end"))
        return struct(
            concat_ws(" ", *get_words_from(words, start, _PHRASE_WORDS)).alias(
                "phrase"
            ),
            span.alias("span"),
        )

    hashes = transform(indices(size(words) - _PHRASE_WORDS + 1), pack_hash_and_position)
    candidates = _find_duplicate_entries(
        hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _find_duplicate_entries(
        transform(candidates, get_phrase_and_span), lambda entry: entry["phrase"]
    )
    return covered_length(sort_array(duplicates["span"]))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. ``key`` must return the entries' leading sort key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return evaluate_once(sort_array(entries), filter_duplicates)


MEASURES: dict[str, Callable[[Text], Column]] = {
    "n_words": lambda text: size(text.words),
    "word_chars": lambda text: length(array_join(text.words, "")),
    "n_symbols": lambda text: text.count_characters("[#*$%&|<>]"),
    "n_dup_lines": lambda text: evaluate_once(
        text.lines(), lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_repeat_words": lambda text: _count_words_in_repeated_phrases(text.words),
}

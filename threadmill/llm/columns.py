"""Column expressions shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_DDL = "row_key struct<doc_id: long, text_hash: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD, for code that decodes characters."""
    return make_valid_utf8(text_or_empty())


def row_key() -> Column:
    """Build a non-null join key from ``doc_id`` and a text hash, to distinguish documents with null or duplicate ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("row_key")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is much faster and equivalent in that case."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def split_words(text: Column) -> Column:
    """Split text into the matches of :data:`WORD_PATTERN`. A single-character split needs no regex, and is faster."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def get_words_from(words: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` words from index ``start``, with nulls past the end of the array.

    Avoids ``slice``, which would copy the whole array when used inside a lambda.
    """
    return [get(words, start + offset if offset else start) for offset in range(count)]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` or its lambdas reference it."""
    return transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the array ``0, 1, ..., count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    Appending to an array copies it, so this doubles the stride on each pass instead: O(n log n) rather than O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return evaluate_once(
        values,
        lambda array: aggregate(
            indices(ceil(log2(size(array))).cast("int")), array, scan_step
        ),
    )


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one ``(start, end)`` span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        total = acc["total"] + end - greatest(acc["end"], span["start"])
        return struct(total.alias("total"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("total"), zero.alias("end")), merge_span)[
        "total"
    ]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of longs. It is sent to the JVM as one string, as ``lit`` would make one call per element."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<bigint>"
    )

"""Detect and mask personally identifiable information (PII).

A regular expression finds candidate spans, a validator checks them, and context words raise or lower
their score. Each row is processed independently, so there is no shuffle.

The patterns use possessive quantifiers and only match from the start of a run of eligible characters. This
does not change the matches, but keeps runtime linear and stack depth constant on inputs such as a million digits.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from threadmill.llm.columns import indices, evaluate_once, prefix_scan, text_or_empty
from threadmill.llm.steps import with_struct_fields

DEFAULT_SCORE_THRESHOLD = 0.5

_CONTEXT_WEIGHT = 0.3
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 20

# Context words suggesting that a nearby number or code is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "checksum",
    "commit",
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping matches, and those that fail the ``confirms`` validator are
    dropped. The base ``score`` is raised near a ``context`` word and lowered near a negative context word.
    ``hint`` is a cheap prefilter regex that must match any text containing a match; other texts are skipped.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] = isnotnull
    context: tuple[str, ...] = ()
    hint: str = "[0-9]"


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[Column], Column] = isnotnull
) -> Callable[[Column], Column]:
    """Build a validator that accepts a match if its digit count is in range and its digits pass ``check``."""

    def validate(match: Column) -> Column:
        digits = regexp_replace(match, "[^0-9]", "")
        return evaluate_once(
            digits,
            lambda value: when(
                length(value).between(min_digits, max_digits), check(value)
            ).otherwise(False),
        )

    return validate


def _sum_digit_terms(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term_fn(digit, position)`` over all digits, where the rightmost digit is at position zero."""

    def add_term(total: Column, position: Column) -> Column:
        return total + term_fn(
            F.ascii(substr(digits, -1 - position, lit(1))) - ord("0"), position
        )

    return aggregate(indices(length(digits)), lit(0), add_term)


def passes_luhn(digits: Column) -> Column:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digit sum must end in 0."""

    def compute_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _sum_digit_terms(digits, compute_term) % 10 == 0


def passes_routing_check(digits: Column) -> Column:
    """Validate an ABA routing number checksum: the digit sum, weighted 1, 7, 3 from the right, must end in 0."""
    return (
        _sum_digit_terms(
            digits, lambda digit, position: digit * lit([1, 7, 3])[position % 3]
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN (ISO 13616): move the first four characters to the end, map A-Z to 10-35, and require mod 97 == 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _has_letters_and_digits(token: Column) -> Column:
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]")


# These four recognizers score above the default threshold even with negative context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.95,
        context=("contact", "email", "mail"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.85,
        _has_valid_octets,
        ("address", "host", "ip"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.9,
        _make_digit_validator(12, 19, passes_luhn),
        ("amex", "card", "credit", "mastercard", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.85,
        _make_digit_validator(9, 15),
        ("call", "mobile", "phone", "tel"),
    ),
)

DEFAULT_RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        0.7,
        passes_mod_97,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "routing",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        0.3,
        passes_routing_check,
        ("aba", "bank", "routing"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        lambda number: ~number.rlike("^(?:000|666|9)|-00-|-0000"),
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        context=("call", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        "access_key",
        r"A[KS]IA(?<!\w{5})[A-Z2-7]{16}(?!\w)",
        0.7,
        context=("access", "key"),
        hint="A[KS]IA",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{12,}+",
        0.3,
        _has_letters_and_digits,
        ("apikey", "bearer", "key", "passwd", "password", "pwd", "secret", "token"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, score)`` sorted by start offset, then recognizer order.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap. Rows are searched
    independently, so document ids and duplicates do not affect the result. Null or empty text has no spans.
    """

    def select_public_fields(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    spans = transform(
        _find_pii_spans(text_or_empty(), recognizers, threshold), select_public_fields
    )
    return with_struct_fields(docs, struct(spans.alias("spans")))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and labeled with the kind of the first span.
    """

    def mask_spans(spans: Column) -> Column:
        text_bytes = make_valid_utf8("text").cast("binary")
        return when(
            size(spans) > 0,
            evaluate_once(text_bytes, lambda value: _replace(value, spans)),
        ).otherwise(col("text"))

    return with_struct_fields(
        docs,
        struct(
            evaluate_once(
                _find_pii_spans(text_or_empty(), recognizers, threshold), mask_spans
            ).alias("text")
        ),
    )


def _find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    spans_by_hint: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_hint.setdefault(recognizer.hint, []).append(
            _spans(text, recognizer, rank)
        )
    candidates = concat(
        *(
            when(text.rlike(hint), concat(*spans)).otherwise(array())
            for hint, spans in spans_by_hint.items()
        )
    )
    return sort_array(F.filter(candidates, lambda span: span["score"] >= threshold))


def _spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span for each match of a recognizer. Matches that fail validation have a null score.

    Spark returns matches without offsets, so offsets are derived from the lengths of the matches and
    the gaps between them. Splitting on the same pattern yields the gaps.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                transform(
                    matches,
                    lambda match, index: length_fn(gaps[index]) + length_fn(match),
                ),
                operator.add,
            )

        def build_span(end_offsets: Column, index: Column) -> Column:
            match = matches[index]
            return struct(
                (end_offsets["end"] - length(match)).alias("start"),
                lit(rank).alias("rank"),
                lit(recognizer.kind).alias("kind"),
                end_offsets["end"].alias("end"),
                (end_offsets["byte_end"] - octet_length(match)).alias("byte_start"),
                end_offsets["byte_end"].alias("byte_end"),
                when(
                    recognizer.confirms(match),
                    _score_match(recognizer, gaps[index], gaps[index + 1]),
                ).alias("score"),
            )

        def pair_offsets(end: Column, byte_end: Column) -> Column:
            return struct(end.alias("end"), byte_end.alias("byte_end"))

        return transform(
            zip_with(
                compute_end_offsets(length),
                compute_end_offsets(octet_length),
                pair_offsets,
            ),
            build_span,
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = evaluate_once(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context_window = concat_ws(
        " ",
        right(text_before, lit(_CHARACTERS_BEFORE)),
        left(text_after, lit(_CHARACTERS_AFTER)),
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context_window.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
            ).cast("int")
            if words
            else lit(0)
        )

    adjusted_score = recognizer.score + _CONTEXT_WEIGHT * (
        contains_any(recognizer.context) - contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return least(F.round(adjusted_score, 6), lit(1.0))


def _replace(text_bytes: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Uses byte offsets, since code point indexing scans from the start of the text."""

    def slice_text(start: Column, end: Column) -> Column:
        return substr(text_bytes, start + 1, end - start).cast("string")

    def build_masked_text(running_max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(running_max_ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["byte_start"] >= previous_end,
                concat(slice_text(previous_end, span["byte_start"]), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(element_at(running_max_ends, -1), octet_length(text_bytes)),
        )

    return evaluate_once(prefix_scan(spans["byte_end"], greatest), build_masked_text)

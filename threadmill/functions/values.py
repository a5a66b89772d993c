"""Strict conversions between strings and typed values.

Spark's casts are lenient: they accept ``y`` as a boolean, ``2020`` as a timestamp and ``1d`` as a
number. Such values indicate a corrupt export, so these conversions return null for them.

These helpers take and return SQL strings. Jobs apply them to every column of every table, and a
whole SQL expression needs one JVM call, whereas ``Column`` objects need several per expression node.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    TimestampType,
)

_INTEGER = r"^[+-]?\d+\z"
_DECIMAL_NUMBER = r"^[+-]?(?>\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def quote_identifier(name: str) -> str:
    """Quote a column name so that it resolves literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_list(values: Iterable[str]) -> str:
    """Return a list of string literals in parentheses, for use in an ``IN`` clause."""
    return f"({', '.join(map(literal, values))})"


def literal_array(values: Iterable[str]) -> str:
    """Build SQL for a constant array of strings."""
    return f"cast(array{literal_list(values)} AS array<string>)"


def is_integer(text: str) -> str:
    """Build SQL that checks whether ``text`` is a decimal integer of any size."""
    return _is_number(text, _INTEGER)


def _is_number(text: str, pattern: str) -> str:
    # Every number sorts between "+" and ":", so the range check skips the regex for ordinary text.
    return f"({text} >= '+' AND {text} < ':' AND {text} RLIKE {literal(pattern)})"


def parse_value(text: str, data_type: DataType) -> str:
    """Build SQL that parses ``text`` as ``data_type``, or null if invalid. Timestamps are naive and read as UTC."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return f"CASE WHEN {text} IN ('True', 'true') THEN true WHEN {text} IN ('False', 'false') THEN false END"
        case TimestampType():
            # The cast only accepts a zone after the seconds, so with the "T" check a full date and time is required.
            return f"CASE WHEN substr({text}, 11, 1) = 'T' THEN try_cast({text} || ' Z' AS timestamp_ltz) END"
        case DoubleType():
            return f"CASE WHEN {_is_number(text, _DECIMAL_NUMBER)} THEN try_cast({text} AS double) END"
        case _:
            return f"try_cast({text} AS {data_type.simpleString()})"


def as_text(value: str, data_type: DataType) -> str:
    """Build SQL that formats a value as a string. Timestamps are in UTC, e.g. ``2022-01-31 08:00:00.250000``."""
    if isinstance(data_type, TimestampType):
        # Unlike date_format, to_csv can override the session time zone.
        options = (
            "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timeZone', 'UTC')"
        )
        return (
            f"CASE WHEN {value} IS NOT NULL THEN to_csv(struct({value}), {options}) END"
        )
    return f"cast({value} AS string)"

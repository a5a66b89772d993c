"""UTC calendar arithmetic.

``to_date`` and ``year`` depend on the session time zone. These helpers use epoch seconds instead, so
a report produces the same dates on every cluster without changing the caller's session config.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC calendar year of a timestamp."""
    return year(utc_day(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / 3600).cast("int")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return year(day) * 12 + month(day) - 1


def start_of_day(day: date) -> Column:
    """Return UTC midnight of ``day`` as a constant, which allows predicate pushdown to the Parquet scan."""
    return timestamp_seconds(lit((day - _EPOCH).days * SECONDS_PER_DAY))


def within_days(timestamp: Column, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp falls within an inclusive range of UTC dates."""
    return (timestamp >= start_of_day(first_day)) & (
        timestamp < start_of_day(last_day + timedelta(days=1))
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` after truncating each to whole seconds: 0.9 s to 1.1 s gives 1."""
    return unix_seconds(end) - unix_seconds(start)

"""Time range filters that limit the stored rows a batch has to scan."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, timestamp_micros, unix_micros

_MICROSECOND = timedelta(microseconds=1)
_MICROSECONDS_PER_DAY = timedelta(days=1) // _MICROSECOND

# Above this limit, the ranges with the smallest gaps are merged. That may read extra rows but never misses any.
_MAX_TIME_RANGES = 16


def build_time_range_filter(
    batch_df: DataFrame, start_col: str, end_col: str, margin: timedelta
) -> Column:
    """Build a filter that keeps every row whose ``[start_col, end_col]`` range is within ``margin`` of a batch row's.

    The filter is built from the days the batch covers, so one very late row adds only its own day, not
    every day since. Predicate pushdown skips the Parquet files and pages outside those days.
    """
    day_ranges = batch_df.select(
        *(
            floor(unix_micros(column) / _MICROSECONDS_PER_DAY)
            for column in (start_col, end_col)
        )
    ).toDF("first", "last")
    days = sorted(
        {
            day
            for first, last in day_ranges.dropna().distinct().collect()
            for day in range(first, last + 1)
        }
    )
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    gaps.sort(key=lambda gap: gap[0] - gap[1])
    bounds = sorted(
        [
            *days[:1],
            *(day for gap in gaps[: _MAX_TIME_RANGES - 1] for day in gap),
            *days[-1:],
        ]
    )
    margin_micros = margin // _MICROSECOND
    predicates = (
        (
            col(end_col)
            >= timestamp_micros(lit(first * _MICROSECONDS_PER_DAY - margin_micros))
        )
        & (
            col(start_col)
            <= timestamp_micros(lit((last + 1) * _MICROSECONDS_PER_DAY + margin_micros))
        )
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, predicates, lit(False))

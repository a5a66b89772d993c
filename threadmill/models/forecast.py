"""Forecast each tag's monthly post count one year ahead.

Most tags have only a few posts per month, far too few to fit a per-tag model. Forum volume and
seasonality are therefore estimated across all tags, and each tag contributes only its share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from threadmill.functions.dates import month_number, start_of_day, utc_day
from threadmill.functions.posts import parse_distinct_tags
from threadmill.sources.workspace import materialize

# Target years as lags: 0 is the forecast year, and 1 is the last observed year, used to fit the weights.
_TARGETS = (0, 1)
_YEARS_BACK = (0, 1, 2)
_SERIES = (
    *(f"year_{lag}" for lag in _YEARS_BACK),
    *(f"before_{target}" for target in _TARGETS),
)

# Damped trend: assume half of the forum's latest growth or decline continues, after clipping to these limits.
_TREND_DAMPING = 0.5
_GROWTH_LIMITS = (0.5, 2.0)


def forecast_tag_counts(
    posts: DataFrame, cutoff: date, yearly_decay: float = 0.6
) -> DataFrame:
    """Return ``(tag, forecast_month, actual, forecast)`` for twelve months starting with the ``cutoff`` month.

    Covers tags used in the previous twelve months. The baseline is the tag's share of that year
    times the forum's expected volume for the month. Two corrections adjust it towards the tag's
    long-run share and its own seasonality. Both use all earlier posts, with each year weighted
    ``yearly_decay`` times as much as the next. The correction weights are fitted on the last observed
    year, so they smooth noise on a small forum and follow trends on a large one.
    """
    first_month = cutoff.replace(day=1)
    history = materialize(_build_monthly_history(posts, first_month, yearly_decay))
    totals = {series: np.zeros(12) for series in _SERIES}
    for month, *counts in (
        history.groupBy("month")
        .sum(*(f"monthly_{series}" for series in _SERIES))
        .collect()
    ):
        for series, count in zip(_SERIES, counts):
            totals[series][month] = count

    share_weight, season_weight = _fit_weights(history, totals)
    last_year = totals["year_1"].sum()
    year_before = totals["year_2"].sum()
    growth = np.clip(last_year / year_before, *_GROWTH_LIMITS) if year_before else 1.0
    baseline, share_delta, season_delta = _build_forecast_terms(
        totals, 0, last_year * growth**_TREND_DAMPING
    )
    return history.filter(col("total_year_1") > 0).select(
        "tag",
        add_months(lit(first_month), "month").alias("forecast_month"),
        col("monthly_year_0").alias("actual"),
        greatest(
            baseline + share_weight * share_delta + season_weight * season_delta,
            lit(0.0),
        ).alias("forecast"),
    )


def _build_monthly_history(
    posts: DataFrame, first_month: date, yearly_decay: float
) -> DataFrame:
    """Return twelve rows per tag, with ``monthly_`` and ``total_`` post counts for each series.

    ``year_n`` is n years before the forecast year, and ``before_n`` is the decayed sum of all years before that.
    """
    created = col("creation_date")
    lag = col("back")
    count = col("count")
    month_offset = month_number(utc_day(created)) - month_number(lit(first_month))
    series_exprs = [when(lag == year, count) for year in _YEARS_BACK]
    series_exprs += [
        when(lag > target, count * F.pow(yearly_decay, lag - target - 1))
        for target in _TARGETS
    ]
    month_counts = col("months")[col("month")]
    return (
        posts.filter(
            (created < start_of_day(first_month.replace(year=first_month.year + 1)))
            & isnotnull("tags")
        )
        .select(
            explode(parse_distinct_tags("tags")).alias("tag"),
            month_offset.alias("offset"),
        )
        .groupBy(
            "tag",
            pmod("offset", lit(12)).alias("month"),
            (-floor(col("offset") / 12)).alias("back"),
        )
        .count()
        .repartition("tag")
        .groupBy("tag", "month")
        .agg(
            *(F.sum(expr).alias(series) for series, expr in zip(_SERIES, series_exprs))
        )
        .groupBy("tag")
        .agg(
            map_from_entries(collect_list(struct("month", struct(*_SERIES)))).alias(
                "months"
            ),
            *(zeroifnull(F.sum(series)).alias(f"total_{series}") for series in _SERIES),
        )
        .withColumn("month", explode(sequence(lit(0), lit(11))))
        .withColumns(
            {
                f"monthly_{series}": zeroifnull(month_counts[series])
                for series in _SERIES
            }
        )
        .drop("months")
    )


def _build_forecast_terms(
    totals: dict[str, np.ndarray], target: int, volume: float
) -> tuple[Column, Column, Column]:
    """Return the baseline and its two corrections for a year with the given ``volume``, using only earlier years."""
    recent = f"year_{target + 1}"
    past = f"before_{target}"
    seasonality = lit(((totals[past] + 1) / (totals[past] + 1).sum()).tolist())[
        col("month")
    ]
    recent_scale, long_run_scale = (
        float(volume / (totals[series].sum() or 1)) for series in (recent, past)
    )

    baseline = col(f"total_{recent}") * recent_scale * seasonality
    long_run_estimate = col(f"total_{past}") * long_run_scale * seasonality
    tag_seasonal_estimate = col(f"monthly_{past}") * long_run_scale
    return (
        baseline,
        long_run_estimate - baseline,
        tag_seasonal_estimate - long_run_estimate,
    )


def _fit_weights(history: DataFrame, totals: dict[str, np.ndarray]) -> list[float]:
    """Fit weights by least squares on the last observed year, aggregating the normal equations in Spark."""
    baseline, *deltas = _build_forecast_terms(totals, 1, totals["year_1"].sum())
    residual = col("monthly_year_1") - baseline
    sums = history.agg(
        *(zeroifnull(F.sum(x * y)) for x in deltas for y in (*deltas, residual))
    ).first()
    equations = np.reshape(sums, (len(deltas), -1))
    weights = np.linalg.solve(equations[:, :-1] + np.eye(len(deltas)), equations[:, -1])
    return np.clip(weights, [-1, 0], [1, 1]).tolist()

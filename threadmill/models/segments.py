"""User segmentation with k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    unix_micros,
)

from threadmill.functions.dates import SECONDS_PER_DAY
from threadmill.models.kmeans import KMeans, nearest_centre

_COUNTER_COLUMNS = ("reputation", "views", "up_votes", "down_votes")

# The tolerance is in standard deviations. Centre shifts below it would reassign very few users.
DEFAULT_SEGMENT_KMEANS = KMeans(k=5, tolerance=0.005)


def segment_users(
    users: DataFrame, kmeans: KMeans = DEFAULT_SEGMENT_KMEANS
) -> DataFrame:
    """Return ``(user_id, segment)`` from k-means on reputation, profile views, votes cast and tenure in days.

    The features are heavy-tailed, so each is transformed with ``ln(1 + x)`` and then standardized.
    Segments are numbered from 0 in ascending order of their centre's reputation.
    """
    tenure_days = (unix_micros("last_access_date") - unix_micros("creation_date")) / (
        SECONDS_PER_DAY * 1e6
    )
    features = [
        log1p(greatest(value, lit(0)))
        for value in (*map(col, _COUNTER_COLUMNS), tenure_days)
    ]
    # Round off floating-point error, which depends on the order in which partitions are summed.
    moments = [
        array(*(F.round(moment(value), 6) for value in features))
        for moment in (avg, stddev_pop)
    ]
    means, stddevs = users.agg(*moments).first()
    scaled = [
        (value - mean) / stddev
        for value, mean, stddev in zip(features, means, stddevs)
        if stddev
    ]
    if not scaled:
        return users.select(col("id").alias("user_id"), lit(0).alias("segment"))

    points = users.withColumns(
        {"dimensions": lit(list(range(len(scaled)))), "values": array(*scaled)}
    )
    centres = np.array(sorted(map(tuple, kmeans.fit(points, len(scaled)))))
    return points.select(
        col("id").alias("user_id"), nearest_centre(centres).alias("segment")
    )

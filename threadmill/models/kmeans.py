"""k-means whose result depends on the rows alone, and not on how they are partitioned.

MLlib draws its starting centres partition by partition, so the same table gives other clusters on
another cluster of machines. Here the start comes from rows chosen by a hash, and every pass over all
rows sums in fixed point, where the order of additions cannot matter.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, lit, pmod, xxhash64

log = logging.getLogger(__name__)

# The code that runs in tasks travels with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIXED_POINT_SCALE = 2**20


class _SparsePoints(NamedTuple):
    """Sparse points: the number of the point, the dimension and the value of every entry."""

    owners: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray
    count: int

    @classmethod
    def of(cls, dimensions: pa.Array, values: pa.Array) -> _SparsePoints:
        owners = np.repeat(np.arange(len(values)), values.value_lengths().to_numpy())
        return cls(
            owners,
            dimensions.flatten().to_numpy(),
            values.flatten().to_numpy(),
            len(values),
        )

    def distances(self, centres: np.ndarray) -> np.ndarray:
        """Squared distances, with a row per centre."""
        own = np.bincount(self.owners, self.values**2, self.count)
        products = [
            np.bincount(self.owners, centre[self.dimensions] * self.values, self.count)
            for centre in centres
        ]
        return (
            own
            - 2 * np.array(products)
            + np.einsum("ij,ij->i", centres, centres)[:, None]
        )

    def sums(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The filled cells of a matrix that has for each centre the sum of its points, and last their number."""
        nearest = self.distances(centres).argmin(axis=0)
        width = centres.shape[1] + 1
        cells = np.concatenate(
            [
                nearest[self.owners] * width + self.dimensions,
                nearest * width + width - 1,
            ]
        )
        amounts = np.round(
            np.concatenate([self.values, np.ones(self.count)]) * _FIXED_POINT_SCALE
        )
        filled, places = np.unique(cells, return_inverse=True)
        return filled, np.bincount(places, amounts).astype(np.int64)


@dataclass(frozen=True)
class KMeans:
    """Clusters rows that have the arrays ``dimensions`` and ``values``.

    With ``spherical``, points must have unit length and centres are kept at it. The best of ``restarts``
    fits to about ``start_rows`` rows is the start. The fit ends once no centre moves further than
    ``tolerance``, or with a warning after ``max_passes``.
    """

    k: int
    tolerance: float
    spherical: bool = False
    max_passes: int = 200
    start_rows: int = 4000
    restarts: int = 5
    seed: int = 1

    def fit(self, points: DataFrame, width: int) -> np.ndarray:
        """The centres of points that have ``width`` dimensions. There are fewer than ``k`` if few points differ."""

        def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    list(_SparsePoints.of(*batch.columns).sums(centres)),
                    ["cell", "amount"],
                )

        points = points.select("dimensions", "values")
        centres = self._start(points, width)
        for _ in range(self.max_passes):
            sums = (
                points.mapInArrow(partial_sums, "cell long, amount long")
                .groupBy("cell")
                .sum("amount")
                .toArrow()
            )
            centres, settled = self._moved(
                centres, *(column.to_numpy() for column in sums.columns)
            )
            if settled:
                return centres
        log.warning("k-means has not converged after %d passes", self.max_passes)
        return centres

    def _start(self, points: DataFrame, width: int) -> np.ndarray:
        """Fit a sample of distinct points, within the dimensions that it uses."""
        rank = xxhash64("dimensions", "values", lit(self.seed))
        distinct = points.agg(approx_count_distinct(rank)).first()[0]
        is_drawn = pmod(rank, lit(2**40)) <= 2**40 * self.start_rows / distinct
        drawn = (
            points.filter(is_drawn)
            .distinct()
            .withColumn("rank", rank)
            .toArrow()
            .sort_by("rank")
        )
        sample = _SparsePoints.of(
            drawn["dimensions"].combine_chunks(), drawn["values"].combine_chunks()
        )
        used, renumbered = np.unique(sample.dimensions, return_inverse=True)
        sample = sample._replace(dimensions=renumbered)

        random = np.random.default_rng(self.seed)
        fits = [
            self._fit_sample(sample, len(used), random) for _ in range(self.restarts)
        ]
        best = min(fits, key=lambda fit: sample.distances(fit).min(axis=0).sum())
        centres = np.zeros((len(best), width))
        centres[:, used] = best
        return centres

    def _fit_sample(
        self, sample: _SparsePoints, width: int, random: np.random.Generator
    ) -> np.ndarray:
        """Lloyd's algorithm after the seeding of k-means++ (Arthur and Vassilvitskii, 2007)."""
        centres = np.zeros((0, width))
        remoteness = np.ones(sample.count)
        while len(centres) < self.k and remoteness.any():
            entries = sample.owners == random.choice(
                sample.count, p=remoteness / remoteness.sum()
            )
            centres = np.vstack(
                [
                    centres,
                    np.bincount(
                        sample.dimensions[entries], sample.values[entries], width
                    ),
                ]
            )
            newest = sample.distances(centres[-1:])[0].round(9).clip(0)
            remoteness = np.minimum(remoteness, newest) if len(centres) > 1 else newest
        for _ in range(self.max_passes):
            centres, settled = self._moved(centres, *sample.sums(centres))
            if settled:
                break
        return centres

    def _moved(
        self, centres: np.ndarray, cells: np.ndarray, amounts: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """The centres of the summed points, and whether they have settled. One without points stays."""
        sums = np.zeros((len(centres), centres.shape[1] + 1))
        sums.flat[cells] = amounts
        scale = (
            np.linalg.norm(sums[:, :-1], axis=1, keepdims=True)
            if self.spherical
            else sums[:, -1:]
        )
        moved = np.divide(sums[:, :-1], scale, out=centres.copy(), where=scale > 0)
        return moved, np.linalg.norm(moved - centres, axis=1).max() <= self.tolerance


def nearest_centre(centres: np.ndarray) -> Column:
    """The number of the centre that a row's point is closest to."""

    @arrow_udf("int")
    def nearest(dimensions: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            _SparsePoints.of(dimensions, values).distances(centres).argmin(axis=0),
            pa.int32(),
        )

    return nearest("dimensions", "values")

"""Bounded-size micro-cluster summaries of point data, used to initialise models.

Good initialisation cuts the number of passes over the points from dozens to a few.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from embergrid.grid import Grid

# Number of coarse bins along the grid's longer side. Each has _FINE_BINS fine bins per side.
_COARSE_BINS = 80
_FINE_BINS = 16
# A fine bin stays a separate micro-cluster if it holds at least total / divisor points.
_DENSITY_THRESHOLD_DIVISOR = 2_000
_MOMENTS = ["n", "x", "y", "xx", "xy", "yy"]

_RESTARTS = 4
_LLOYD_STEPS = 40


@dataclass(frozen=True)
class MicroClusters:
    """One row of moments per micro-cluster: count, sums and sums of products about ``origin``."""

    origin: np.ndarray
    moments: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        return self.moments[:, 0]

    @property
    def offsets(self) -> np.ndarray:
        """The centroid of each micro-cluster, relative to ``origin``."""
        return self.moments[:, 1:3] / self.moments[:, :1]


def moment_terms(origin: np.ndarray) -> list[Column]:
    """Return a point's moment terms, centred on ``origin`` to keep small variances accurate."""
    x = col("lon") - float(origin[0])
    y = col("lat") - float(origin[1])
    return [lit(1.0), x, y, x * x, x * y, y * y]


def summarize(points: DataFrame, grid: Grid) -> MicroClusters:
    """Aggregate a grid's points into at most about 8,500 micro-clusters, finer in dense areas."""
    origin = np.array(
        [(span.first + span.last) / 2 * grid.step for span in (grid.x, grid.y)]
    )
    bin_size = max(grid.x.size, grid.y.size) * grid.step / (_COARSE_BINS * _FINE_BINS)
    fine_bins = points.groupBy(
        floor(col("lon") / bin_size).alias("i"), floor(col("lat") / bin_size).alias("j")
    ).agg(
        *(F.sum(term).alias(name) for term, name in zip(moment_terms(origin), _MOMENTS))
    )

    is_dense = col("dense")
    bin_keys = (
        when(is_dense, col(name)).otherwise(floor(col(name) / _FINE_BINS)).alias(name)
        for name in ("i", "j")
    )
    rows = (
        fine_bins.withColumn(
            "dense", col("n") * _DENSITY_THRESHOLD_DIVISOR >= points.count()
        )
        .groupBy(is_dense, *bin_keys)
        .agg(*map(F.sum, _MOMENTS))
        .collect()
    )
    moments = [row[-len(_MOMENTS) :] for row in sorted(rows)]
    return MicroClusters(origin, np.array(moments).reshape(-1, len(_MOMENTS)))


def find_nearest_centers(
    positions: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each position's nearest centre and the squared distance to it."""
    sq_dists = np.square(positions[:, :1] - centers[:, 0]) + np.square(
        positions[:, 1:] - centers[:, 1]
    )
    return sq_dists.argmin(axis=1), sq_dists.min(axis=1)


def init_centers(
    positions: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centres of several weighted k-means++ runs, or the positions if <= ``k``."""
    if len(positions) <= k:
        return positions
    rng = np.random.default_rng(seed)
    initial_centers = [
        _kmeans_plus_plus(positions, weights, k, rng) for _ in range(_RESTARTS)
    ]
    candidates = [
        _run_lloyd(positions, weights, centers) for centers in initial_centers
    ]
    return min(
        candidates,
        key=lambda centers: weights @ find_nearest_centers(positions, centers)[1],
    )


def _kmeans_plus_plus(
    positions: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    center_indexes, sampling_weights = [], weights
    while len(center_indexes) < k and sampling_weights.sum() > 0:
        center_indexes.append(
            rng.choice(len(positions), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = (
            weights * find_nearest_centers(positions, positions[center_indexes])[1]
        )
    return positions[center_indexes]


def _run_lloyd(
    positions: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    for _ in range(_LLOYD_STEPS):
        labels = find_nearest_centers(positions, centers)[0]
        counts = np.bincount(labels, weights, len(centers))[:, None]
        sums = [
            np.bincount(labels, weights * coords, len(centers))
            for coords in positions.T
        ]
        new_centers = np.divide(
            np.column_stack(sums), counts, out=centers.copy(), where=counts > 0
        )
        if np.array_equal(new_centers, centers):
            break
        centers = new_centers
    return centers

"""Find demand centres by running k-means on exact pickup coordinates.

MLlib's ``KMeans`` does not accept initial centres from Python and can produce empty clusters.
This module runs each Lloyd iteration as one aggregation, starting from nearly converged centres.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    max_by,
    struct,
)

from embergrid.grid import STUDY_PLANE, Grid
from embergrid.models.convergence import MAX_ITERATIONS, passes
from embergrid.models.summary import init_centers, summarize
from embergrid.operators.cells import events_in_grid
from embergrid.operators.projection import evaluate_once
from embergrid.sources.scratch import cached, create_local_dataframe

Position = tuple[float, float]

_SCHEMA = "center_id int, lon double, lat double, pickups bigint, squared_error double"


class _Cluster(NamedTuple):
    center: Position
    pickups: int
    error: float
    mean: Position
    farthest: Position

    @property
    def shift(self) -> float:
        return math.dist(self.center, self.mean)


def fit_centers(
    points: DataFrame,
    k: int = 20,
    grid: Grid = STUDY_PLANE,
    max_shift: float = 0.002,
    min_gain: float = 0.01,
    max_passes: int = MAX_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Fit ``k`` centres to the points in the grid, or one per distinct position if there are fewer.

    Centres are numbered in ``lon``, ``lat`` order and include their cluster's point count and sum
    of squared distances. The fit converges when every centre is within ``max_shift`` degrees of its
    cluster mean and another update would reduce the error by a fraction of at most ``min_gain``.
    Raises ``NotConvergedError`` if that takes more than ``max_passes`` iterations.
    """
    with cached(events_in_grid(points, grid).select("lon", "lat")) as points_in_grid:
        centers = _start(points_in_grid, k, grid, seed)
        for _ in passes(max_passes, "k-means"):
            clusters = _assign_clusters(points_in_grid, centers)
            if _has_converged(clusters, k, max_shift, min_gain):
                break
            centers = _update_centers(clusters, k)
    rows = [
        (center_id, *c.center, c.pickups, c.error)
        for center_id, c in enumerate(clusters)
    ]
    return create_local_dataframe(points.sparkSession, rows, _SCHEMA)


def _has_converged(
    clusters: list[_Cluster], k: int, max_shift: float, min_gain: float
) -> bool:
    error = sum(cluster.error for cluster in clusters)
    gain = sum(cluster.pickups * cluster.shift**2 for cluster in clusters)
    is_stable = (
        all(cluster.shift <= max_shift for cluster in clusters)
        and gain <= min_gain * error
    )
    return error == 0 or (is_stable and len(clusters) == k)


def _update_centers(clusters: list[_Cluster], k: int) -> list[Position]:
    """Return the cluster means as the new centres.

    Missing centres are reseeded from the farthest points of the highest-error clusters.
    """
    highest_error = sorted(clusters, key=lambda cluster: -cluster.error)[
        : k - len(clusters)
    ]
    # Keep zero-error centres: averaging identical points can introduce floating-point drift.
    means = [cluster.mean if cluster.error else cluster.center for cluster in clusters]
    return means + [cluster.farthest for cluster in highest_error]


def _start(points: DataFrame, k: int, grid: Grid, seed: int) -> list[Position]:
    summary = summarize(points, grid)
    centers = init_centers(summary.offsets + summary.origin, summary.weights, k, seed)
    return list(map(tuple, centers.tolist()))


def _assign_clusters(points: DataFrame, centers: list[Position]) -> list[_Cluster]:
    """Assign each point to its nearest centre and aggregate per cluster.

    Ties go to the centre that sorts first.
    """
    centers = sorted(set(centers))
    if not centers:
        return []
    sq_dists = (
        f"(lon - {x}D) * (lon - {x}D) + (lat - {y}D) * (lat - {y}D)" for x, y in centers
    )
    stats_df = (
        evaluate_once(points, {"gaps": array(*map(expr, sq_dists))})
        .withColumn("gap", array_min("gaps"))
        .groupBy(array_position("gaps", col("gap")) - 1)
        .agg(
            count("*"),
            F.sum("gap"),
            struct(avg("lon"), avg("lat")),
            struct(max_by("lon", "gap"), max_by("lat", "gap")),
        )
    )
    return [
        _Cluster(centers[index], *stats) for index, *stats in sorted(stats_df.collect())
    ]

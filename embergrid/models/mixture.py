"""A two-dimensional Gaussian mixture model of pickup locations.

MLlib's ``GaussianMixture`` has no variance floor, so a component collapses onto a repeated
location, such as a taxi rank. This module implements the same expectation-maximisation (EM) with
a variance floor. Each iteration is one aggregation that returns six sums per component.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, expr, greatest, lit, log

from embergrid.grid import STUDY_PLANE, Grid
from embergrid.models.convergence import MAX_ITERATIONS, passes
from embergrid.models.summary import (
    MicroClusters,
    moment_terms,
    find_nearest_centers,
    init_centers,
    summarize,
)
from embergrid.operators.cells import events_in_grid
from embergrid.sources.scratch import cached, create_local_dataframe

_SCHEMA = (
    "component int, weight double, lon double, lat double, var_lon double, var_lat double, "
    "covariance double, mean_log_density double"
)
_WARM_UP_STEPS = 150
# Every component gets this fraction of all points, so its mean and covariance are always defined.
_MIN_COMPONENT_WEIGHT = 1e-9


@dataclass(frozen=True)
class _Mixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, min_variance: float) -> _Mixture:
        """Estimate the maximum-likelihood mixture from one row of moments per component."""
        moments = moments + _MIN_COMPONENT_WEIGHT * moments.sum(axis=0)
        normalized = moments / moments[:, :1]
        means = normalized[:, 1:3]
        raw_cov = (
            normalized[:, [3, 4, 4, 5]].reshape(-1, 2, 2)
            - means[:, :, None] * means[:, None, :]
        )
        eigvals, eigvecs = np.linalg.eigh(raw_cov)
        clipped_eigvals = np.maximum(eigvals, min_variance * (1 + 1e-6))
        covariances = (eigvecs * clipped_eigvals[:, None, :]) @ eigvecs.transpose(
            0, 2, 1
        )
        return cls(moments[:, 0] / moments[:, 0].sum(), means, covariances)

    def coefficients(self) -> np.ndarray:
        """Return each component's weighted log density as coefficients of the moment terms."""
        precision = np.linalg.inv(self.covariances)
        linear = (precision @ self.means[:, :, None])[:, :, 0]
        normalizer = 2 * np.pi * np.sqrt(np.linalg.det(self.covariances))
        constant = (
            np.log(self.weights / normalizer) - (linear * self.means).sum(axis=1) / 2
        )
        quadratic = -precision.reshape(-1, 4)[:, [0, 1, 3]] * [0.5, 1, 0.5]
        return np.column_stack([constant, linear, quadratic])


def fit_mixture(
    points: DataFrame,
    k: int = 8,
    grid: Grid = STUDY_PLANE,
    min_variance: float = 1e-6,
    tolerance: float = 0.005,
    max_passes: int = MAX_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Fit ``k`` components to the points in the grid and return them by descending weight.

    The result is empty if there are no points. No component has a variance below ``min_variance``
    in any direction. ``mean_log_density`` is evaluated on all points for the exact model returned,
    and fitting stops when an iteration improves it by less than ``tolerance``. Raises
    ``NotConvergedError`` if that takes more than ``max_passes`` iterations.
    """
    with cached(events_in_grid(points, grid).select("lon", "lat")) as grid_points:
        micro_clusters = summarize(grid_points, grid)
        if not len(micro_clusters.weights):
            return create_local_dataframe(points.sparkSession, [], _SCHEMA)
        model, prev_log_likelihood = (
            _warm_up(micro_clusters, k, min_variance, seed),
            -np.inf,
        )
        for _ in passes(max_passes, "The mixture"):
            log_likelihood, moments = _expectation_step(
                grid_points, model, micro_clusters.origin
            )
            if log_likelihood - prev_log_likelihood < tolerance:
                break
            model, prev_log_likelihood = (
                _Mixture.from_moments(moments, min_variance),
                log_likelihood,
            )

    cov_entries = model.covariances.reshape(-1, 4)[:, [0, 3, 1]]
    params = np.column_stack(
        [model.weights, model.means + micro_clusters.origin, cov_entries]
    )
    rows = [
        (i, *row, log_likelihood)
        for i, row in enumerate(sorted(params.tolist(), reverse=True))
    ]
    return create_local_dataframe(points.sparkSession, rows, _SCHEMA)


def _warm_up(
    micro_clusters: MicroClusters, k: int, min_variance: float, seed: int
) -> _Mixture:
    """Initialise the model by running EM with one set of responsibilities per micro-cluster."""
    centers = init_centers(micro_clusters.offsets, micro_clusters.weights, k, seed)
    responsibilities = np.eye(k)[
        find_nearest_centers(micro_clusters.offsets, centers)[0]
    ]
    mean_terms = micro_clusters.moments / micro_clusters.moments[:, :1]
    for _ in range(_WARM_UP_STEPS):
        model = _Mixture.from_moments(
            responsibilities.T @ micro_clusters.moments, min_variance
        )
        log_densities = mean_terms @ model.coefficients().T
        responsibilities = np.exp(
            log_densities - log_densities.max(axis=1, keepdims=True)
        )
        responsibilities /= responsibilities.sum(axis=1, keepdims=True)
    return model


def _expectation_step(
    points: DataFrame, model: _Mixture, origin: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean log density and each component's responsibility-weighted moments."""
    terms = {f"term_{i}": term for i, term in enumerate(moment_terms(origin))}
    log_densities = {
        f"log_{i}": expr(
            " + ".join(f"{coef!r}D * {term}" for coef, term in zip(row, terms))
        )
        for i, row in enumerate(model.coefficients().tolist())
    }
    odds = {
        f"odds_{i}": exp(col(name) - col("top")) for i, name in enumerate(log_densities)
    }
    responsibilities = {
        f"share_{i}": col(name) / col("whole") for i, name in enumerate(odds)
    }
    mean_log_density, *moment_sums = (
        points.withColumns(terms)
        .withColumns(log_densities)
        .withColumn("top", greatest(*log_densities, lit(float("-inf"))))
        .withColumns(odds)
        .withColumn("whole", expr(" + ".join(odds)))
        .withColumns(responsibilities)
        .agg(
            avg(col("top") + log("whole")),
            *(
                expr(f"sum({resp} * {term})")
                for resp in responsibilities
                for term in terms
            ),
        )
        .first()
    )
    return mean_log_density, np.reshape(
        moment_sums, (len(responsibilities), len(terms))
    )

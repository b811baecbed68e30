"""Validate the models against brute-force recomputation and held-out days."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from embergrid.models import forecast
from embergrid.models.centers import fit_centers
from embergrid.models.convergence import NotConvergedError
from embergrid.models.mixture import fit_mixture
from embergrid.plans import cells, density, density_sql, history, history_sql, inputs
from tests.support import (
    assert_same_rows,
    create_points_df,
    collect_rows,
    fetch_sql_rows,
)


def positions_in_grid(data_dir):
    return np.array(fetch_sql_rows(data_dir, density_sql.POSITIONS_IN_GRID))


def assert_good_centers(centers_df, points):
    center_ids, lon, lat, pickups, errors = np.array(sorted(collect_rows(centers_df))).T
    centers = np.column_stack([lon, lat])
    assert list(center_ids) == list(range(min(20, len(np.unique(points, axis=0)))))
    assert centers.tolist() == sorted(centers.tolist())

    sq_distances = np.square(points[:, None] - centers).sum(axis=2)
    for center_id, center in enumerate(centers):
        in_cluster = sq_distances.argmin(axis=1) == center_id
        assert in_cluster.sum() == pickups[center_id] >= 1
        assert sq_distances[in_cluster, center_id].sum() == pytest.approx(
            errors[center_id]
        )
        assert np.hypot(*(points[in_cluster].mean(axis=0) - center)) <= 0.005

    normalized = (points - points.min(axis=0)) / np.maximum(
        np.ptp(points, axis=0), 1e-300
    )
    tile_ids = np.minimum(normalized * [5, 4], [4, 3]).astype(int) @ [4, 1]
    tiles = [points[tile_ids == tile_id] for tile_id in np.unique(tile_ids)]
    assert errors.sum() <= sum(
        np.square(tile - tile.mean(axis=0)).sum() for tile in tiles
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_centers_are_cluster_means_and_outperform_uniform_tiling(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    assert_good_centers(
        density.pickup_centers(spark, data_dir), positions_in_grid(data_dir)
    )


@pytest.mark.parametrize("distinct", [1, 7, 20, 45])
def test_fit_centers_handles_few_nearly_identical_points(spark, distinct):
    points = np.array(
        [(-74.1 + 1e-7 * i, 40.7 + 1e-7 * (i % 7)) for i in range(distinct)] * 3
    )
    assert_good_centers(fit_centers(create_points_df(spark, points)), points)


def log_density(points, mean, covariance):
    offsets = points - mean
    sq_mahalanobis = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
    return -sq_mahalanobis / 2 - np.log(2 * np.pi * np.sqrt(np.linalg.det(covariance)))


def validate_mixture_fit(components_df, points):
    rows = sorted(components_df.collect())
    weights = [row.weight for row in rows]
    assert [row.component for row in rows] == list(range(8))
    assert weights == sorted(weights, reverse=True) and min(weights) > 0
    assert sum(weights) == pytest.approx(1)
    log_probs = []
    for row in rows:
        covariance = [[row.var_lon, row.covariance], [row.covariance, row.var_lat]]
        assert np.linalg.eigvalsh(covariance).min() >= 1e-6
        log_probs.append(
            np.log(row.weight) + log_density(points, [row.lon, row.lat], covariance)
        )
    (mean_log_density,) = {row.mean_log_density for row in rows}
    assert mean_log_density == pytest.approx(
        np.logaddexp.reduce(log_probs).mean(), rel=1e-9
    )
    return mean_log_density


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_mixture_log_density_is_correct_and_exceeds_single_gaussian(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    points = positions_in_grid(data_dir)
    baseline = log_density(
        points, points.mean(axis=0), np.cov(points.T, bias=True)
    ).mean()
    assert (
        validate_mixture_fit(density.pickup_mixture_model(spark, data_dir), points)
        >= baseline + 1
    )


@pytest.mark.parametrize("fit", [fit_centers, fit_mixture])
def test_fit_raises_when_not_converged(spark, fit):
    points_df = create_points_df(spark, [(-74.1 + 1e-7 * i, 40.7) for i in range(45)])
    with pytest.raises(NotConvergedError, match="in 1 passes"):
        fit(points_df, max_passes=1)


def test_mixture_components_do_not_collapse_on_identical_points(spark):
    points = np.array([(-74.1, 40.7)] * 50)
    validate_mixture_fit(fit_mixture(create_points_df(spark, points)), points)


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_demand_forecast_outperforms_previous_week_baseline(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = fetch_sql_rows(data_dir, history_sql.DEMAND_ON_TEST_DAYS)
    rows = collect_rows(history.cell_demand_forecast(spark, data_dir))
    assert_same_rows([row[:5] for row in rows], expected)
    actual, baseline, predicted = np.array([row[3:] for row in rows]).T
    assert predicted.min() >= 0
    assert (
        np.square(predicted - actual).sum() <= 0.8 * np.square(baseline - actual).sum()
    )


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_hot_cell_prediction_outperforms_previous_day_baseline(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = fetch_sql_rows(data_dir, history_sql.HOT_ON_TEST_DAYS)
    rows = collect_rows(history.hot_cell_prediction(spark, data_dir))
    assert_same_rows([row[:5] for row in rows], expected)
    actual, baseline, probability = np.array([row[3:] for row in rows]).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert (
        np.square(probability - actual).sum()
        <= 0.8 * np.square(baseline - actual).sum()
    )


def test_demand_forecast_is_robust_to_an_outlier_day(spark, medium_dir):
    with_outlier = expr("if(x = -7409 AND y = 4068 AND z = 140, 1000000, trips)")
    cube_df = inputs.pickup_cube(spark, medium_dir, inputs.DAILY_GRID).withColumn(
        "trips", with_outlier
    )
    forecast_df = forecast.forecast_demand(
        cube_df, inputs.DAILY_GRID, history.FIRST_TEST_DAY
    )
    error_ratio = "sum(pow(predicted - actual, 2)) / sum(pow(baseline - actual, 2))"
    assert forecast_df.selectExpr(error_ratio).first()[0] <= 0.8


@pytest.mark.parametrize(
    "model", [forecast.forecast_demand, forecast.predict_hot_cells]
)
def test_forecast_does_not_leak_same_day_or_future_data(spark, small_dir, model):
    cutoff_day = history.FIRST_TEST_DAY + 9
    cube_df = inputs.pickup_cube(spark, small_dir, inputs.DAILY_GRID)
    since_cutoff = col("z") >= cutoff_day
    shifted_df = cube_df.filter(since_cutoff & (col("x") < -7370)).selectExpr(
        "x + 1", "y", "z", "trips * 50"
    )

    def predict_through_cutoff(counts_df):
        result_df = model(counts_df, inputs.DAILY_GRID, history.FIRST_TEST_DAY)
        return result_df.filter(col("z") <= cutoff_day).select(
            "x", "y", "z", result_df.columns[-1]
        )

    perturbed_df = cube_df.filter(~since_cutoff).union(shifted_df)
    assert_same_rows(
        predict_through_cutoff(perturbed_df).collect(),
        predict_through_cutoff(cube_df).collect(),
    )


@pytest.mark.parametrize(
    "plan",
    [
        density.pickup_centers,
        density.pickup_mixture_model,
        history.cell_demand_forecast,
        history.hot_cell_prediction,
        history.emerging_hot_spot_classes,
        history.hot_region_outlines,
        cells.significant_cells,
        cells.simulated_cell_significance,
    ],
)
def test_plan_handles_empty_and_edge_case_input(spark, empty_dir, awkward_dir, plan):
    assert plan(spark, empty_dir).collect() == []
    assert plan(spark, awkward_dir).collect()

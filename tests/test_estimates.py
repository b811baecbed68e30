"""Tests that every estimate stays within its documented error bounds."""

import random
from collections import Counter

import numpy as np
import pytest

from embergrid.operators.estimates import find_frequent_points
from embergrid.plans import cells_sql, estimates, estimates_sql
from tests.support import (
    assert_same_rows,
    create_points_df,
    collect_rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_geofence_estimates_are_bounded_by_inner_and_outer_rectangle_counts(
    spark, data_dir
):
    bounds = {
        row[0]: row[1:]
        for row in fetch_sql_rows(data_dir, estimates_sql.GEOFENCE_COUNT_RANGES)
    }
    estimated = collect_rows(estimates.approx_hot_geofences(spark, data_dir))
    assert sorted(fence for fence, _ in estimated) == sorted(bounds)
    assert all(
        bounds[fence][0] <= pickups <= bounds[fence][1] for fence, pickups in estimated
    )


def test_approx_hot_cells_match_exact_result(spark, data_dir):
    approx_df = estimates.approx_hot_cells(spark, data_dir)
    assert_same_rows(approx_df.collect(), fetch_sql_rows(data_dir, cells_sql.TOP_CELLS))


def assert_frequent_points_are_found(result_df, counts, one_in):
    threshold = counts.total() / one_in
    estimated = {(lon, lat): pickups for lon, lat, pickups in collect_rows(result_df)}
    assert {point for point, count in counts.items() if count >= threshold} <= set(
        estimated
    )
    assert all(
        0 <= pickups - counts[point] < threshold / 3
        for point, pickups in estimated.items()
    )
    assert all(counts[point] > threshold / 2 for point in estimated)


def test_frequent_points_use_one_in_1000_support_threshold(spark, data_dir):
    exact = fetch_sql_rows(data_dir, estimates_sql.PICKUPS_PER_POSITION)
    counts = Counter({(lon, lat): pickups for lon, lat, pickups in exact})
    result_df = estimates.approx_frequent_points(spark, data_dir)
    assert_frequent_points_are_found(result_df, counts, 1000)


@pytest.mark.parametrize("tasks", [1, 7])
def test_point_at_support_threshold_is_found_regardless_of_partitioning(spark, tasks):
    rng = random.Random(10)
    positions = (
        [(0, 0)] * 8_000 + [(-0.0, 0)] * 8_000 + [(1e-9, 1 / 3)] * 500 + [(2, 2)] * 249
    )
    positions += [(rng.random(), 3) for _ in range(50_000 - len(positions))]
    rng.shuffle(positions)
    result_df = find_frequent_points(
        create_points_df(spark, positions).repartition(tasks), one_in=100
    )
    assert_frequent_points_are_found(result_df, Counter(positions), 100)


def test_cab_count_estimates_are_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, estimates_sql.CABS_PER_ZONE)
    }
    estimated = collect_rows(estimates.approx_zone_cabs(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(exact)
    for *key, cabs in estimated:
        assert cabs >= 1 and abs(cabs - exact[tuple(key)]) <= max(
            0.05 * exact[tuple(key)], 2
        )


def test_fare_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    fares_per_zone = fetch_sql_rows(data_dir, estimates_sql.FARES_PER_ZONE)
    exact = {zone: np.array(fares) for zone, fares in fares_per_zone}
    estimated = collect_rows(estimates.approx_zone_fare_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(
        (z, len(f)) for z, f in exact.items()
    )
    for zone, trips, *values in estimated:
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in exact[zone]
            assert (exact[zone] < value).sum() <= (quantile + 0.005) * trips + 1
            assert (exact[zone] <= value).sum() >= (quantile - 0.005) * trips - 1

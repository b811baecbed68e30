"""Tests for binning, the space-time cube, neighbourhoods and Gi*, using hand-checkable cases."""

import itertools
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit

from embergrid.functions.statistics import gi_star_score
from embergrid.grid import (
    HOUR_OF_WEEK,
    STUDY_GRID,
    STUDY_PLANE,
    Grid,
    Period,
    Span,
    TimeAxis,
)
from embergrid.operators import neighborhoods
from embergrid.operators.cells import (
    all_cells,
    assign_cells,
    bin_space,
    cell_counts,
    grid_stats,
)
from embergrid.operators.getis_ord import gi_star, gi_star_full, top_cells
from embergrid.sources.scratch import create_local_dataframe
from tests.support import assert_same_rows, create_points_df, collect_rows

CUBE_SCHEMA = "x int, y int, z int, trips bigint"
TINY_GRID = Grid(1.0, Span(0, 3), Span(0, 3), TimeAxis(dayofmonth, Span(1, 3)))
TINY_CUBE = [(1, 1, 2, 6), (3, 3, 3, 1), (1, 0, 1, 2), (0, 0, 1, 4)]


def test_study_grid_has_81_by_41_by_31_cells():
    assert (STUDY_GRID.x, STUDY_GRID.y) == (Span(-7450, -7370), Span(4050, 4090))
    assert STUDY_GRID.cells == 102_951


def test_grid_requires_positive_step_and_ordered_bounds():
    with pytest.raises(ValueError, match="positive"):
        Grid(0, Span(0, 1), Span(0, 1))
    with pytest.raises(ValueError, match="down to"):
        Span(2, 1)


def test_binning_floors_double_quotient_and_checks_bounds_on_indexes(spark):
    cases = {
        (-73.985, 40.755): (-7399, 4075, True),
        (-73.93, 40.76): (-7394, 4075, True),
        (-74.5, 40.5): (-7450, 4050, True),
        (-74.500001, 40.499999): (-7451, 4049, False),
        (-73.695, 40.91): (-7370, 4090, True),
        (-73.69, 40.910001): (-7369, 4091, False),
        (1e308, -5e9): (2**31 - 1, -(2**31), False),
    }
    binned_df = bin_space(create_points_df(spark, cases)).select(
        "x", "y", STUDY_PLANE.contains()
    )
    assert collect_rows(binned_df) == list(cases.values())


def test_cell_counts_exclude_non_finite_coordinates(spark):
    points_df = create_points_df(
        spark, [(0.5, 0.5), ("nan", "nan"), ("inf", 0.5), (0.5, "-inf")]
    )
    assert collect_rows(cell_counts(points_df, TINY_GRID.with_time(None))) == [
        (0, 0, 1)
    ]


def test_time_axes_ignore_daylight_saving(spark):
    dst_gap_row = (0.0, 0.0, datetime(2012, 3, 11, 2, 30))
    event_df = create_local_dataframe(
        spark, [dst_gap_row], "lon double, lat double, ts timestamp_ntz"
    )
    march = Period(date(2012, 3, 1), date(2012, 3, 31))
    axes = (march.daily, march.hourly, HOUR_OF_WEEK)
    time_steps = [
        assign_cells(event_df, STUDY_PLANE.with_time(axis)).first().z for axis in axes
    ]
    assert time_steps == [10, 10 * 24 + 2, 6 * 24 + 2]


def test_cell_numbers_are_ordered_by_time_then_x_then_y(spark):
    grid = Grid(1.0, Span(-2, 0), Span(5, 6), TINY_GRID.time)
    numbered_df = all_cells(spark, grid).select(grid.cell_number(), "z", "x", "y")
    cells = itertools.product(range(1, 4), range(-2, 1), range(5, 7))
    assert collect_rows(numbered_df) == [
        (number, *cell) for number, cell in enumerate(cells)
    ]


def test_gi_star_score_matches_reference_values(spark):
    # Reference values for 100,000 trips on the study grid: local sum, neighbour count and score.
    mean, std = 0.9713358782333343, 9.911833856090206
    expected = [
        (4115, 27, 79.39845481859541),
        (3995, 27, 77.06821726123778),
        (3762, 26, 73.94444320287084),
        (3656, 26, 71.84686618889124),
        (3437, 27, 66.23261261952474),
    ]
    sums_df = create_local_dataframe(
        spark, expected, "s bigint, w bigint, known double"
    )
    score = gi_star_score(col("s"), col("w"), lit(102_951), lit(mean), lit(std))
    assert collect_rows(sums_df.select("s", "w", score)) == expected


def test_only_occupied_neighbours_count_and_ties_rank_lowest_cell_first(spark):
    ranked_df = top_cells(
        gi_star(create_local_dataframe(spark, TINY_CUBE, CUBE_SCHEMA), TINY_GRID)
    )
    assert collect_rows(ranked_df.withColumn("g_score", F.round("g_score", 6))) == [
        (0, 0, 1, 4, 12, 3, 6.253791, 1),
        (1, 0, 1, 2, 12, 3, 6.253791, 2),
        (1, 1, 2, 6, 12, 3, 6.253791, 3),
        (3, 3, 3, 1, 1, 1, 0.690804, 4),
    ]


def test_gi_star_full_includes_empty_neighbours(spark):
    scores = gi_star_full(
        create_local_dataframe(spark, TINY_CUBE, CUBE_SCHEMA), TINY_GRID
    ).collect()
    assert len(scores) == TINY_GRID.cells
    assert {
        row[:3]: (row.neighbors, round(row.g_score, 6)) for row in scores if row.trips
    } == {
        (0, 0, 1): (8, 3.570286),
        (1, 0, 1): (12, 2.734283),
        (1, 1, 2): (27, 1.278577),
        (3, 3, 3): (8, -0.423593),
    }


def test_uniform_counts_produce_null_scores(spark):
    uniform_df = all_cells(spark, TINY_GRID).withColumn("trips", lit(7).cast("long"))
    assert {row.g_score for row in gi_star(uniform_df, TINY_GRID).collect()} == {None}


def test_grid_stats_do_not_overflow_on_large_counts(spark):
    cube_df = create_local_dataframe(
        spark, [(0, 0, 1, 10**12), (1, 1, 1, 3)], CUBE_SCHEMA
    )
    assert grid_stats(cube_df, TINY_GRID.cells).first().sum_squares == 10**24 + 9


def test_groups_are_scored_independently_including_null_key(spark):
    rows = [(None, *cell) for cell in TINY_CUBE] + [("other", 0, 0, 1, 99)]
    cubes_df = create_local_dataframe(spark, rows, f"fleet string, {CUBE_SCHEMA}")
    grouped_df = gi_star(cubes_df, TINY_GRID, by=["fleet"])
    expected_df = gi_star(
        create_local_dataframe(spark, TINY_CUBE, CUBE_SCHEMA), TINY_GRID
    )
    assert_same_rows(
        grouped_df.filter("fleet IS NULL").drop("fleet").collect(),
        expected_df.collect(),
    )


def test_hour_of_week_neighbourhoods_wrap_around(spark):
    grid = TINY_GRID.with_time(HOUR_OF_WEEK)
    cube_df = create_local_dataframe(
        spark, [(0, 0, 0, 1), (1, 1, 167, 10), (0, 0, 2, 100)], CUBE_SCHEMA
    )
    sums_df = neighborhoods.compute_neighborhood_sums(cube_df, grid).select(
        "z", "neighbor_trips"
    )
    assert dict(collect_rows(sums_df)) == {0: 11, 167: 11, 2: 100}


@pytest.mark.parametrize("by_bricks", [False, True])
def test_neighbourhood_sums_match_brute_force(spark, monkeypatch, by_bricks):
    if by_bricks:
        monkeypatch.setattr(neighborhoods, "SCATTER_CELLS", 0)
        monkeypatch.setattr(neighborhoods, "BRICK_CELLS", 27)
    rng = random.Random(1)
    counts = {
        tuple(rng.randint(-5, 5) for _ in "xyz"): rng.randint(1, 9) for _ in range(400)
    }
    expected = []
    for cell, trips in counts.items():
        neighbor_trips = [
            n for other, n in counts.items() if math.dist(cell, other) < 2
        ]
        expected.append((*cell, trips, sum(neighbor_trips), len(neighbor_trips)))
    cube_df = create_local_dataframe(spark, [row[:4] for row in expected], CUBE_SCHEMA)
    grid = Grid(1.0, Span(-5, 5), Span(-5, 5), TimeAxis(dayofmonth, Span(-5, 5)))
    assert_same_rows(
        neighborhoods.compute_neighborhood_sums(cube_df, grid).collect(), expected
    )

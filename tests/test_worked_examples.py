"""Test the operators on small inputs with hand-computed expected results."""

import math

import pytest
from pyspark.sql.functions import dayofmonth

from embergrid.grid import Grid, Span, TimeAxis
from embergrid.operators import siting, surfaces
from embergrid.operators.parsing import parse_zones
from embergrid.operators.quality import summarize_trip_quality
from embergrid.operators.scan import space_time_scan
from embergrid.operators.zones import index_zones
from embergrid.sources.scratch import create_local_dataframe
from tests.support import (
    assert_same_rows,
    create_points_df,
    collect_rows,
    create_texts_df,
    create_trips_df,
)

CUBE_2D_SCHEMA = "x int, y int, trips bigint"


def test_records_are_duplicates_only_if_all_fields_match(spark):
    # Synthetic remarks: the first two are crafted to produce a hash collision.
    colliding = ["!!!~~~~!" + "x" * 24 + "!!!!~!~~", '5#j^"SK"' + "x" * 24 + "!!!!81>g"]
    remarks = [remark + "x" * 24 for remark in colliding] + [None, ""]
    trips = [{"source_file": "different", "remark": remark} for remark in remarks]
    trips += [
        {"source_file": "equal", "remark": remark}
        for remark in (None, None, "a", "a", "a")
    ]
    report_df = summarize_trip_quality(create_trips_df(spark, trips)).select(
        "source_file", "records", "repeated"
    )
    assert sorted(collect_rows(report_df)) == [("different", 4, 0), ("equal", 5, 3)]


def test_space_time_scan_scores_against_location_and_day_totals(spark):
    # Two distant locations and two days, with 10 trips per location and 10 per day.
    cells = [(0, 0, 1, 8), (0, 0, 2, 2), (9, 0, 1, 2), (9, 0, 2, 8)]
    grid = Grid(1.0, Span(0, 9), Span(0, 0), TimeAxis(dayofmonth, Span(1, 2)))
    clusters_df = space_time_scan(
        create_local_dataframe(spark, cells, "x int, y int, z int, trips bigint"), grid
    )
    score = 8 * math.log(8 / 5) + 12 * math.log(12 / 15)
    expected = [(0, 0, 0, 1, 1, 8, 5.0, score), (9, 0, 0, 2, 1, 8, 5.0, score)]
    assert_same_rows(clusters_df.collect(), expected)


def test_balanced_zones_split_only_quadrants_over_capacity(spark):
    # Capacity is 12 / 4 = 3 trips: the lower-left quadrant has 7, and the upper-right exactly 3.
    cube_df = create_local_dataframe(
        spark, [(0, 0, 6), (1, 1, 1), (2, 2, 1), (3, 3, 2), (3, 0, 2)], CUBE_2D_SCHEMA
    )
    zones_df = siting.build_balanced_zones(
        cube_df, Grid(1.0, Span(0, 3), Span(0, 3)), one_in=4
    )
    assert sorted(collect_rows(zones_df)) == [
        (0, 0, 1, 6),
        (1, 1, 1, 1),
        (2, 0, 2, 2),
        (2, 2, 2, 3),
    ]


def test_max_coverage_selects_zones_by_marginal_gain(spark):
    # "1,0,3,1" covers the second-most points, but adds only the one at x=3. "0,0,1,1" adds none.
    points_df = create_points_df(spark, [(x, 0) for x in (0, 0, 1, 2, 2, 3, 8, 9)])
    raw_zones_df = create_texts_df(
        spark, "rectangle", ["0,0,1,1", "0,0,2,1", "1,0,3,1", "8,0,9,1"]
    )
    selected_df = siting.select_max_coverage_zones(
        points_df, index_zones(parse_zones(raw_zones_df))
    )
    assert collect_rows(selected_df) == [
        (1, "0,0,2,1", 5, 5),
        (2, "8,0,9,1", 2, 7),
        (3, "1,0,3,1", 1, 8),
    ]


def test_proposed_zones_are_disjoint_and_within_grid_bounds(spark):
    # The two-column candidates have 7, 9, 7, 3 and 1 trips. The 9 excludes both 7s; the 3 excludes the 1.
    cube_df = create_local_dataframe(
        spark, [(0, 0, 3), (1, 1, 4), (2, 0, 5), (3, 1, 2), (4, 0, 1)], CUBE_2D_SCHEMA
    )
    zones_df = siting.propose_zones(cube_df, Grid(1.0, Span(0, 5), Span(0, 1)), side=2)
    assert collect_rows(zones_df) == [(1, 1, 0, 9), (2, 3, 0, 3)]


def test_kernel_density_uses_quartic_kernel(spark):
    # With a bandwidth of 2, distances of 0, 1 and sqrt(2) give weights of 1, 9/16 and 1/4.
    points_df = create_points_df(spark, [(0, 0), (-1, 0)])
    density_df = surfaces.kernel_density(
        points_df, Grid(1.0, Span(0, 2), Span(0, 1)), bandwidth=2.0
    )
    expected = {
        (0, 0): 1 + 9 / 16,
        (1, 0): 9 / 16,
        (0, 1): 9 / 16 + 1 / 4,
        (1, 1): 1 / 4,
    }
    assert {(x, y): value for x, y, value in collect_rows(density_df)} == pytest.approx(
        expected
    )

"""Test range joins and range counts against hand-written cases and brute-force results."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from embergrid.operators.parsing import parse_zones
from embergrid.operators.rectangle_index import RectangleIndex
from embergrid.operators.zone_activity import find_peak_window
from embergrid.operators.zones import hot_zones, index_zones, zone_gi_star
from embergrid.sources.scratch import create_local_dataframe
from tests.support import (
    create_boxes_df,
    create_points_df,
    collect_rows,
    create_texts_df,
)

POINTS = [(0, 0), (1, 1), (1, 1), (2, 2), (5, 5)]
ZONES = [
    "3,3,1,1",
    "2,2,2,2",
    "10,10,11,11",
    "1,1,3,3",
    "0.0,0,2,2",
    "0,0,2,2",
    "0,0,2,2",
    "-2,-2,0,0",
    "-1,-1,0,0",
]


def build_zone_index(spark, zone_strings):
    return index_zones(parse_zones(create_texts_df(spark, "rectangle", zone_strings)))


def holds(box, point):
    return box[0] <= point[0] <= box[2] and box[1] <= point[1] <= box[3]


def test_hot_zones_includes_boundaries_counts_duplicates_and_sorts_by_zone_string(
    spark,
):
    assert collect_rows(
        hot_zones(create_points_df(spark, POINTS), build_zone_index(spark, ZONES))
    ) == [
        (1, "-1,-1,0,0", 1),
        (2, "-2,-2,0,0", 1),
        (3, "0,0,2,2", 8),
        (4, "0.0,0,2,2", 4),
        (5, "1,1,3,3", 3),
        (6, "2,2,2,2", 1),
    ]


def test_include_empty_returns_zero_counts_for_empty_and_inverted_zones(spark):
    result_df = hot_zones(
        create_points_df(spark, POINTS),
        build_zone_index(spark, ZONES),
        include_empty=True,
    )
    assert [row[:2] for row in result_df.collect() if row.hotness == 0] == [
        (6, "10,10,11,11"),
        (8, "3,3,1,1"),
    ]


# Mix typical coordinates with tile boundaries, grid bounds and values far outside the grid.
coordinates = st.one_of(
    st.sampled_from(
        [0.0, -0.0, 2**-20, 0.5, 1.0, -256.0, 256.0, 300.0, 1e308, -1e308, 5e-324]
    ),
    st.floats(-2, 2),
    st.floats(-0.001, 0.001),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(*[coordinates] * 4), min_size=25, max_size=40),
    st.lists(st.tuples(*[coordinates] * 2), min_size=25, max_size=40),
)
def test_index_finds_each_pair_exactly_once(spark, boxes, points):
    points += [box[:2] for box in boxes] + [box[2:] for box in boxes]
    index = RectangleIndex(create_boxes_df(spark, boxes))
    points_df = create_points_df(spark, points)
    name_by_id = dict(collect_rows(index.rectangles.select("box_id", "name")))

    expected_matches = [
        [name for name, box in enumerate(boxes) if holds(box, point)]
        for point in points
    ]
    joined_pairs = sorted(
        (row.id, name_by_id[row.box_id]) for row in index.join(points_df).collect()
    )
    assert joined_pairs == [
        (point_id, name)
        for point_id, names in enumerate(expected_matches)
        for name in names
    ]
    match_rows = sorted(index.with_matches(points_df, "name").collect())
    assert [sorted(row.matches) for row in match_rows] == expected_matches

    expected_overlaps = [
        [i, j]
        for (i, a), (j, b) in itertools.combinations(enumerate(boxes), 2)
        if max(a[0], b[0]) <= min(a[2], b[2]) and max(a[1], b[1]) <= min(a[3], b[3])
    ]
    actual_overlaps = (
        sorted([name_by_id[row.box_id], name_by_id[row.other_id]])
        for row in index.overlaps().collect()
    )
    assert sorted(actual_overlaps) == expected_overlaps


def test_join_preserves_point_columns_on_name_collision(spark):
    schema = "lon double, lat double, level int, tile string"
    points_df = create_local_dataframe(spark, [(1.0, 1.0, 7, "a")], schema)
    index = RectangleIndex(create_boxes_df(spark, [(0, 0, 2, 2)]))
    assert collect_rows(index.describe(index.join(points_df), "name")) == [
        (1.0, 1.0, 7, "a", 0)
    ]


def test_gi_star_is_null_when_zone_counts_are_equal(spark):
    zone_index = build_zone_index(spark, ["0,0,1,1", "4,4,5,5", "8,8,9,9"])
    scores_df = zone_gi_star(
        create_points_df(spark, [(0, 0), (4, 4), (9, 9)] * 7), zone_index
    )
    assert [row.g_score for row in scores_df.collect()] == [None] * 3


@pytest.mark.parametrize("seconds", [1, 7, 3600])
def test_find_peak_window_returns_earliest_window_with_max_count(spark, seconds):
    rng = random.Random(seconds)
    offsets = sorted(rng.randint(-20 * seconds, 20 * seconds) for _ in range(120))
    window_counts = {
        start: sum(start <= offset < start + seconds for offset in offsets)
        for start in offsets
    }
    peak_start = max(window_counts, key=window_counts.get)

    epoch = datetime(1970, 1, 1)
    rows = [(0.5, 0.5, epoch + timedelta(seconds=offset)) for offset in offsets]
    events_df = create_local_dataframe(
        spark, rows, "lon double, lat double, ts timestamp_ntz"
    )
    assert collect_rows(
        find_peak_window(events_df, build_zone_index(spark, ["0,0,1,1"]), seconds)
    ) == [
        (
            "0,0,1,1",
            epoch + timedelta(seconds=peak_start),
            window_counts[peak_start],
            len(offsets),
        )
    ]

"""Test distance and similarity joins against brute force on dense inputs with many ties."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from embergrid.functions.geometry import BOUNDS
from embergrid.operators import near_copies, nearby
from embergrid.operators.near_copies import group_near_duplicates
from embergrid.operators.stands import find_nearest_stand, compute_stand_catchments
from embergrid.sources.scratch import create_local_dataframe
from tests.support import create_boxes_df, create_points_df, collect_rows


@pytest.mark.parametrize("rows_per_task", [100_000, 700])
def test_nearby_counts_match_brute_force_on_dense_skewed_input(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(nearby, "ROWS_PER_TASK", rows_per_task)
    rng = np.random.default_rng(3)
    # Sample a lattice around a block corner so that many pairs fall exactly on a threshold.
    lon, lat = rng.integers(-25, 26, (2, 3000)) * 0.0002
    seconds = rng.integers(-12, 13, 3000) * 50
    lon[:1000], lat[:1000], seconds[:500] = 0.0002, 0.0, 0

    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=int(offset)) for offset in seconds
    ]
    rows = list(zip(range(3000), lon.tolist(), lat.tolist(), timestamps))
    events_df = create_local_dataframe(
        spark, rows, "id bigint, lon double, lat double, ts timestamp_ntz"
    )
    within_radius = (
        np.square(lon - lon[:, None]) + np.square(lat - lat[:, None]) <= 0.000004
    )
    expected = (within_radius & (abs(seconds - seconds[:, None]) <= 300)).sum(
        axis=1
    ) - 1
    counts_df = nearby.count_nearby_events(events_df, "id", 0.002, 300)
    assert sorted(collect_rows(counts_df)) == list(enumerate(expected))


def test_nearest_stand_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(4)
    stands = rng.integers(-20, 21, (300, 2)) / 1024
    points = rng.integers(-100, 101, (3000, 2)) / 2048
    sq_distances = np.square(points[:, None] - stands).sum(axis=2)
    expected = [
        (i, row.argmin() if row.min() <= 0.0004 else None)
        for i, row in enumerate(sq_distances)
    ]

    stands_df = create_points_df(spark, stands).withColumnRenamed("id", "stand_id")
    nearest_df = find_nearest_stand(
        create_points_df(spark, points), stands_df, 0.02, "id"
    )
    assert sorted(collect_rows(nearest_df.select("id", "stand_id"))) == expected


def test_catchment_includes_boundary_and_is_shared_by_colocated_stands(spark):
    stands_df = create_points_df(spark, [(0, 0), (0, 0), (90, 0)]).withColumnRenamed(
        "id", "stand_id"
    )
    points_df = create_points_df(spark, [(3, 4), (0, -1), (4, 4)])
    assert sorted(collect_rows(compute_stand_catchments(points_df, stands_df, 5))) == [
        (0, 2, 3.0),
        (1, 2, 3.0),
        (2, 0, None),
    ]


def test_near_duplicate_groups_match_brute_force_at_similarity_threshold(spark):
    rng = random.Random(5)
    boxes = [(0, 0, 2, 1), (0, 0, 1, 1), (1, 0, 1, 5)]
    for _ in range(25):
        x, y = rng.uniform(0, 6), rng.uniform(0, 6)
        width, height = rng.choices([0.5, 1, 2], k=2)
        # Shifting by a third of the width puts a pair exactly at the similarity threshold.
        for shift in rng.choices([0, width / 3, 2 * width / 3], k=24):
            corners = (x + shift, y, x + shift + width, y + height)
            boxes.append(
                tuple(
                    coord + rng.choice([0, 0, rng.gauss(0, 0.01)]) for coord in corners
                )
            )

    box_ids = [box_id for box_id, box in enumerate(boxes) if box[0] < box[2]]
    mins, maxs = np.hsplit(np.array(boxes)[box_ids], 2)
    overlaps = np.minimum(maxs, maxs[:, None]) - np.maximum(mins, mins[:, None])
    areas = (maxs - mins).prod(axis=1)
    adjacency = (overlaps > 0).all(axis=2) & (
        3 * overlaps.prod(axis=2) >= areas + areas[:, None]
    )
    labels = np.array(box_ids)
    for _ in box_ids:
        labels = np.where(adjacency, labels, len(boxes)).min(axis=1)
    expected = zip(
        box_ids,
        labels,
        (labels == labels[:, None]).sum(axis=1),
        adjacency.sum(axis=1) - 1,
    )
    assert sorted(
        collect_rows(group_near_duplicates(create_boxes_df(spark, boxes), "name"))
    ) == list(expected)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    bounds = ["0.01 + id * 1e-9", "0.01D", "1.02 + id * 1e-9", "1.02D"]
    cluster_df = spark.range(300_000).selectExpr("id", *bounds).toDF("id", *BOUNDS)
    groups_df = group_near_duplicates(cluster_df, "id").drop("id").distinct()
    assert collect_rows(groups_df) == [(0, 300_000, 299_999)]


def generate_two_clusters_at_threshold(count):
    """Return two clusters of equal squares, a third of a side apart, so half the cross pairs match."""
    left = (
        -74
        + np.arange(count) % 2 * 0.01 / 3
        + np.random.default_rng(3).random(count) * 1e-6
    )
    return np.column_stack(
        [left, np.full(count, 40.7), left + 0.01, np.full(count, 40.71)]
    )


def test_borderline_clusters_are_split_to_limit_pairwise_comparisons(
    spark, monkeypatch
):
    original_compare = near_copies._compare_members
    pair_counts = []

    def compare_spy(pairs, shapes):
        pair_counts.extend(row.member_pairs for row in pairs.collect())
        return original_compare(pairs, shapes)

    monkeypatch.setattr(near_copies, "_compare_members", compare_spy)
    boxes = generate_two_clusters_at_threshold(2000)
    mins, maxs = boxes[:, :2], boxes[:, 2:]
    overlap_areas = (
        np.minimum(maxs[:, None], maxs) - np.maximum(mins[:, None], mins)
    ).prod(axis=2)
    areas = (maxs - mins).prod(axis=1)
    match_counts = (3 * overlap_areas >= areas[:, None] + areas).sum(axis=1) - 1
    actual = collect_rows(group_near_duplicates(create_boxes_df(spark, boxes), "name"))
    assert sorted(actual) == [
        (box_id, 0, 2000, count) for box_id, count in enumerate(match_counts)
    ]
    assert sum(pair_counts) < 10 * len(boxes)

"""Tests for connected components, hill climbing and region outlines."""

import random
import re

import pytest
from pyspark.sql.functions import dayofmonth

from embergrid.grid import Grid, Span, TimeAxis
from embergrid.operators import components
from embergrid.operators.clusters import assign_peak_basins
from embergrid.operators.outlines import build_region_outlines
from embergrid.plans import history, history_sql
from embergrid.sources.scratch import create_local_dataframe
from tests.support import collect_rows, fetch_sql_rows


@pytest.mark.parametrize("edges_per_task", [500_000, 150])
def test_connected_components_of_path_star_and_random_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(6)
    shuffled = rng.sample(range(1000, 1600), 600)
    edges = [(node, node + 1) for node in range(-300, 300)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2**62, leaf) for leaf in range(2000, 2600)] + [
        (9000, 9000),
        (9002, 9001),
    ] * 2
    edges += [(rng.randint(3000, 3800), rng.randint(3000, 3800)) for _ in range(400)]

    members = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = members[src] | members[dst]
        members.update(dict.fromkeys(merged, merged))
    result_df = components.connected_components(
        create_local_dataframe(spark, edges, "src long, dst long")
    )
    assert sorted(collect_rows(result_df)) == sorted(
        (node, min(group)) for node, group in members.items()
    )


def test_hill_climbing_reaches_peak_of_long_gradient(spark):
    cells = [(x, 0, x + 1) for x in range(700)]
    grid = Grid(1.0, Span(0, 699), Span(0, 0))
    basins_df = assign_peak_basins(
        create_local_dataframe(spark, cells, "x int, y int, trips bigint"), grid
    )
    assert sorted(collect_rows(basins_df.select("x", "peak_x", "hops"))) == [
        (x, 698, abs(698 - x)) for x in range(700)
    ]


def compute_region_outlines(spark, *masks):
    """Build region outlines from daily ASCII masks (``#`` is a hot cell; first row is y = 0)."""
    cells = [
        (x, y, z, 1, 3.0 if char == "#" else 0.0)
        for z, mask in enumerate(masks)
        for y, line in enumerate(mask.split())
        for x, char in enumerate(line)
    ]
    scores_df = create_local_dataframe(
        spark, cells, "x int, y int, z int, trips bigint, g_score double"
    )
    grid = Grid(
        1.0, Span(0, 29), Span(0, 29), TimeAxis(dayofmonth, Span(0, len(masks) - 1))
    )
    return sorted(build_region_outlines(scores_df, grid).collect())


def parse_rings(wkt):
    rings = re.findall(r"\(([^()]+)\)", wkt)
    return [
        [tuple(map(float, vertex.split())) for vertex in ring.split(",")]
        for ring in rings
    ]


def signed_area(ring):
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:])) / 2


def test_hole_touching_exterior_at_vertex_forms_separate_ring(spark):
    (region,) = compute_region_outlines(spark, "### #.# ##.")
    assert (region.cells, region.holes) == (7, 1)
    assert region.outline == (
        "POLYGON ((0 0, 3 0, 3 2, 2 2, 2 3, 0 3, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))"
    )


def test_random_mask_outlines_are_simple_rings_with_area_equal_to_cell_count(spark):
    rng = random.Random(8)
    masks = [
        " ".join("".join(rng.choices("##.", k=25)) for _ in range(25)) for _ in range(6)
    ]
    regions = compute_region_outlines(spark, *masks)
    assert sum(region.cells for region in regions) == "".join(masks).count("#")
    for region in regions:
        rings = parse_rings(region.outline)
        areas = [signed_area(ring) for ring in rings]
        assert sum(areas) == region.cells and len(rings) == region.holes + 1
        assert areas[0] > 0 and all(area < 0 for area in areas[1:])
        assert all(len(set(ring)) == len(ring) - 1 for ring in rings)


def test_tracks_regions_that_appear_split_merge_and_vanish(spark):
    regions = compute_region_outlines(spark, "###..#", "#.#..#", "###...", "##...#")
    assert [(region.z, region.origin, region.fate) for region in regions] == [
        (0, "appeared", "splits"),
        (0, "appeared", "continues"),
        (1, "split", "merges"),
        (1, "split", "merges"),
        (1, "continued", "vanishes"),
        (2, "merged", "continues"),
        (3, "continued", "open"),
        (3, "appeared", "open"),
    ]
    ids = [region.region_id for region in regions]
    assert [ids.index(region.track_id) for region in regions] == [
        0,
        1,
        0,
        0,
        1,
        0,
        0,
        7,
    ]
    assert regions[0].successors == regions[5].predecessors == ids[2:4]


def test_outline_area_and_trips_match_hot_cell_totals(spark, medium_dir):
    regions = history.hot_region_outlines(spark, medium_dir).collect()
    [(cell_count, trip_count)] = fetch_sql_rows(medium_dir, history_sql.HOT_CELL_TOTALS)
    area = sum(
        signed_area(ring) for region in regions for ring in parse_rings(region.outline)
    )
    assert area == pytest.approx(cell_count * 0.01**2)
    assert sum(region.trips for region in regions) == trip_count

"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from embergrid.grid import STUDY_PLANE
from embergrid.operators import joins
from embergrid.operators.cells import cell_counts
from embergrid.plans import (
    cells,
    density,
    estimates,
    history,
    records,
    statements,
    zones,
)
from embergrid.sources.tables import read_table
from tests.support import get_final_plan


def count_trip_scans(df):
    return len(re.findall("FileScan.*_point", get_final_plan(df)))


@pytest.mark.parametrize(
    "plan",
    [
        cells.top_cells,
        cells.neighbor_pairs,
        cells.hot_cells_hour_of_week,
        cells.hot_cells_by_resolution,
        cells.hot_dropoff_cells,
        cells.gi_star_full_neighborhood,
        cells.gi_star_fine_grid,
        cells.gi_star_distance_weighted,
        cells.local_moran_clusters,
        history.hot_streaks,
        history.emerging_hot_spot_classes,
        density.balanced_zones,
        estimates.approx_hot_cells,
        estimates.approx_frequent_points,
        records.trip_quality_report,
        zones.hot_zones_all,
        zones.zone_flows,
    ],
)
def test_plan_scans_trips_once(spark, small_dir, plan):
    assert count_trip_scans(plan(spark, small_dir)) == 1


@pytest.mark.parametrize("zones_are_few", [True, False])
def test_sql_analysis_does_not_rely_on_auto_broadcast(
    spark, small_dir, monkeypatch, zones_are_few
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    if not zones_are_few:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    plan = get_final_plan(statements.sql_zone_cell_scores(session, small_dir))
    [(join_strategy, join_keys)] = re.findall(r"(\w+)Join \[([^]]*)\].*LeftOuter", plan)
    assert join_strategy == ("BroadcastHash" if zones_are_few else "SortMerge")
    assert zones_are_few or re.findall(r"(\w+)#", join_keys) == ["x", "y", "salt"]
    assert len(re.findall("FileScan.*_point", plan)) == 1


def test_top_cells_reads_two_columns_and_parses_each_once_in_jvm(spark, small_dir):
    plan = get_final_plan(cells.top_cells(spark, small_dir))
    assert "ReadSchema: struct<pickup_time:string,pickup_point:string>" in plan
    assert plan.count("split(") == plan.count("as timestamp_ntz") == 1
    assert "TakeOrderedAndProject" in plan and not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "plan",
    [
        zones.zone_join,
        zones.smallest_zone_per_trip,
        zones.nearest_stand,
        statements.sql_functions,
    ],
)
def test_per_trip_plans_do_not_shuffle_trips(spark, small_dir, plan):
    plan_above_scan = get_final_plan(plan(spark, small_dir)).partition("FileScan")[0]
    assert "Exchange" not in plan_above_scan


def test_grid_bounds_are_pushed_down_for_numeric_coordinates(spark, small_dir):
    cube_df = cell_counts(read_table(spark, small_dir, "pickup_feed"), STUDY_PLANE)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(lon,-74\.51", get_final_plan(cube_df)
    )

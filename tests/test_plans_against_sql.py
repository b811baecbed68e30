"""Check that each plan with a reference SQL query returns the same rows as that query in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from embergrid.operators import (
    joins,
)
from embergrid.plans.catalog import get_all_plans, main
from tests.support import assert_same_rows, run_sql

# Plans that cannot be expressed in SQL. Each has dedicated tests.
PLANS_WITHOUT_SQL = {
    "approx_frequent_points",
    "approx_hot_cells",
    "approx_hot_geofences",
    "approx_zone_cabs",
    "approx_zone_fare_quantiles",
    "cell_demand_forecast",
    "clustering_by_distance",
    "emerging_hot_spot_classes",
    "empty_cab_moves",
    "hot_cell_prediction",
    "hot_region_outlines",
    "pickup_centers",
    "pickup_mixture_model",
    "shared_ride_pairs",
    "significant_cells",
    "simulated_cell_significance",
    "trip_flow_districts",
}

# Every other plan `name` must have a reference query `NAME` in the sibling `_sql` module.
PLANS = {
    name: (
        plan,
        getattr(importlib.import_module(f"{plan.__module__}_sql"), name.upper()),
    )
    for name, plan in get_all_plans().items()
    if name not in PLANS_WITHOUT_SQL
}


def _compare(spark, name: str, data_dir: str) -> None:
    plan, reference_sql = PLANS[name]
    result_df = plan(spark, data_dir)
    columns, expected = run_sql(data_dir, reference_sql)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "CartesianProduct" not in physical_plan
        and "NestedLoopJoin" not in physical_plan
    )


def _compare_selected(request, spark, data_dir: str) -> dict:
    """Run the comparisons for the class's selected tests concurrently to save time."""
    items = (item for item in request.session.items if item.cls is request.cls)
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(_compare, spark, name, data_dir) for name in plan_names
        }


def test_plan_runs_from_cli(spark, small_dir, tmp_path):
    main(["top_cells", small_dir, f"{tmp_path}/result"])
    _, expected = run_sql(small_dir, PLANS["top_cells"][1])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result").collect(), expected)


class TestDefaultLimits:
    @pytest.fixture(scope="class", params=["small_dir", "awkward_dir", "empty_dir"])
    @classmethod
    def outcomes(cls, request, spark):
        return _compare_selected(request, spark, request.getfixturevalue(request.param))

    @pytest.mark.parametrize("name", PLANS)
    def test_plan_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()

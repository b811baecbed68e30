"""Compute the minimum-distance moves of empty cabs that balance each day's dropoffs and pickups.

Spark aggregates the rides to a net balance per day and cell. Days are independent and have at most
one row per grid cell, so each day is solved within a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

_SCHEMA = "day date, from_x int, from_y int, to_x int, to_y int, cabs bigint, cell_steps bigint"


def compute_rebalancing_moves(rides: DataFrame) -> DataFrame:
    """Compute how many ``cabs`` to move from cells with excess dropoffs to ones with excess pickups.

    Each ride goes from cell ``x``, ``y`` to ``to_x``, ``to_y`` and is assigned to the date of its
    ``ts``. The moves minimize each day's total ``cell_steps`` (cabs times Manhattan distance).
    """

    def build_balance_change(prefix: str, change: int) -> Column:
        cell_cols = (col(prefix + axis).alias(axis) for axis in ("x", "y"))
        return struct(*cell_cols, lit(change).alias("change"))

    def compute_daily_moves(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("x", "ascending"), ("y", "ascending")])
        x, y, balance = (cells[name].to_numpy() for name in ("x", "y", "balance"))
        sources = np.flatnonzero(balance > 0)
        sinks = np.flatnonzero(balance < 0)
        distances = abs(x[sources, None] - x[sinks]) + abs(y[sources, None] - y[sinks])
        flows = solve_min_cost_flow(distances, balance[sources], -balance[sinks])
        flow_edges = np.nonzero(flows)
        source = sources[flow_edges[0]]
        sink = sinks[flow_edges[1]]
        endpoints = {
            "from_x": x[source],
            "from_y": y[source],
            "to_x": x[sink],
            "to_y": y[sink],
        }
        metrics = {
            "cabs": flows[flow_edges],
            "cell_steps": flows[flow_edges] * distances[flow_edges],
        }
        return pa.table({"day": cells["day"].take(source), **endpoints, **metrics})

    # Each day is small but slow to solve, so stop Spark from coalescing partitions by input size.
    num_partitions = rides.sparkSession.sparkContext.defaultParallelism
    day = col("ts").cast("date").alias("day")
    return (
        rides.select(
            day,
            inline(array(build_balance_change("", -1), build_balance_change("to_", 1))),
        )
        .groupBy("day", "x", "y")
        .agg(F.sum("change").alias("balance"))
        .filter("balance != 0")
        .repartition(num_partitions, "day")
        .groupBy("day")
        .applyInArrow(compute_daily_moves, _SCHEMA)
    )


def solve_min_cost_flow(
    costs: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Solve a balanced transportation problem with Ford and Fulkerson's primal-dual method.

    Flow is sent only along edges with zero reduced cost (the cost minus both node potentials). When
    no such path reaches unmet demand, the potentials are updated to make another edge admissible.
    """
    supply, demand = supply.copy(), demand.copy()
    flows = np.zeros(costs.shape, np.int64, order="F")
    reduced_costs = costs - costs.min(axis=0)
    while supply.any():
        visited, parent_source, parent_sink = _find_augmenting_paths(
            reduced_costs, flows, supply
        )
        deficit_sinks = np.flatnonzero((parent_source >= 0) & (demand > 0))
        if not len(deficit_sinks):
            delta = reduced_costs[visited][:, parent_source < 0].min()
            reduced_costs[visited] -= delta
            reduced_costs += delta * (parent_source >= 0)
        for sink in deficit_sinks.tolist():
            path_sources = [parent_source[sink]]
            path_sinks = [sink]
            while parent_sink[path_sources[-1]] >= 0:
                path_sinks.append(parent_sink[path_sources[-1]])
                path_sources.append(parent_source[path_sinks[-1]])
            backward_edges = path_sources[:-1], path_sinks[1:]
            bottleneck = min(
                supply[path_sources[-1]], demand[sink], *flows[backward_edges]
            )
            flows[path_sources, path_sinks] += bottleneck
            flows[backward_edges] -= bottleneck
            supply[path_sources[-1]] -= bottleneck
            demand[sink] -= bottleneck
    return flows


def _find_augmenting_paths(
    reduced_costs: np.ndarray, flows: np.ndarray, supply: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run BFS from sources with supply: forward on admissible edges, back on edges with flow."""
    visited = supply > 0
    parent_source = np.full(reduced_costs.shape[1], -1)
    parent_sink = np.full(len(supply), -1)
    sources = np.flatnonzero(visited)
    while True:
        is_admissible = reduced_costs[sources] == 0
        sinks = np.flatnonzero(is_admissible.any(axis=0) & (parent_source < 0))
        if not len(sinks):
            return visited, parent_source, parent_sink
        parent_source[sinks] = sources[is_admissible[:, sinks].argmax(axis=0)]
        has_flow = flows[:, sinks] > 0
        sources = np.flatnonzero(has_flow.any(axis=1) & ~visited)
        parent_sink[sources] = sinks[has_flow[sources].argmax(axis=1)]
        visited[sources] = True

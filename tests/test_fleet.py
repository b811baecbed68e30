"""Brute-force and optimality tests for rebalancing, ride pooling, districts and Ripley's K."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest

from embergrid.grid import Grid, Span
from embergrid.models import districts as district_search
from embergrid.operators import pooling
from embergrid.operators.rebalancing import solve_min_cost_flow
from embergrid.plans import density, density_sql, fleet, fleet_sql
from embergrid.sources.scratch import create_local_dataframe
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_min_cost_flow_matches_brute_force_optimum():
    rng = np.random.default_rng(1)
    for _ in range(60):
        samples = rng.integers(0, 5, (2, 6))
        sources, sinks = (np.unique(side, return_inverse=True)[1] for side in samples)
        costs = rng.integers(1, 9, (sources.max() + 1, sinks.max() + 1))
        flows = solve_min_cost_flow(costs, np.bincount(sources), np.bincount(sinks))
        min_cost = min(
            costs[sources, assignment].sum() for assignment in permutations(sinks)
        )
        assert (flows * costs).sum() == min_cost


def test_empty_cab_moves_rebalance_each_day_at_minimum_distance(spark, data_dir):
    balances = Counter()
    moves_by_day = defaultdict(list)
    for _, ts, *_, x, y, to_x, to_y in fetch_sql_rows(data_dir, fleet_sql.RIDES):
        if ts:
            balances[ts.date(), x, y] -= 1
            balances[ts.date(), to_x, to_y] += 1
    for day, x, y, to_x, to_y, cabs, steps in collect_rows(
        fleet.empty_cab_moves(spark, data_dir)
    ):
        assert balances[day, x, y] >= cabs > 0 and steps == cabs * (
            abs(x - to_x) + abs(y - to_y)
        )
        balances[day, x, y] -= cabs
        balances[day, to_x, to_y] += cabs
        moves_by_day[day].append((x, y, to_x, to_y))
    assert not any(balances.values())

    for moves in map(np.array, moves_by_day.values()):
        steps = np.abs(moves[:, None, :2] - moves[:, 2:]).sum(axis=2)
        cost_deltas = steps - steps.diagonal()[:, None]
        for via in range(len(moves)):
            cost_deltas = np.minimum(
                cost_deltas, cost_deltas[:, via, None] + cost_deltas[via]
            )
        assert cost_deltas.diagonal().min() == 0


def brute_force_pairs(rides):
    rides, candidates = sorted(rides, key=lambda ride: ride[1]), []
    for i, (left_id, left_ts, *left_coords) in enumerate(rides):
        for right_id, right_ts, *right_coords in rides[i + 1 :]:
            if (wait_seconds := int((right_ts - left_ts).total_seconds())) > 300:
                break
            dx, dy, to_dx, to_dy = (
                left - right for left, right in zip(left_coords, right_coords)
            )
            if (
                dx * dx + dy * dy <= 0.000004
                and to_dx * to_dx + to_dy * to_dy <= 0.0001
            ):
                candidates.append((wait_seconds, *sorted((left_id, right_id))))
    matches = {}
    for wait_seconds, left_id, right_id in sorted(candidates):
        if left_id not in matches and right_id not in matches:
            matches |= {
                left_id: (right_id, wait_seconds),
                right_id: (left_id, wait_seconds),
            }
    return [(ride[0], *matches.get(ride[0], (None, None))) for ride in rides]


def test_shared_ride_pairs_equal_brute_force_greedy_matching(spark, data_dir):
    rides = [ride[:6] for ride in fetch_sql_rows(data_dir, fleet_sql.RIDES) if ride[1]]
    result_df = fleet.shared_ride_pairs(spark, data_dir)
    assert_same_rows(result_df.collect(), brute_force_pairs(rides))


def test_dense_duplicate_and_chained_rides_are_matched_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(pooling, "PAIRS_PER_TASK", 1)
    rng = random.Random(2)

    def sample_coords():
        return [rng.uniform(0, extent) for extent in (0.014, 0.004, 0.07, 0.02)]

    trips = [
        (rng.randrange(span), sample_coords())
        for span in (2, 60, 9000)
        for _ in range(400)
    ]
    trips += [(1, [0.0] * 4)] * 101 + [(10_000 + 7 * i, [0.0] * 4) for i in range(15)]
    ids = [*rng.sample(range(5000), 1301), *range(5000, 5015)]
    start = datetime(2012, 3, 11, 1, 59)
    rides = [
        (i, start + timedelta(seconds=offset), *coords)
        for i, (offset, coords) in zip(ids, trips)
    ]
    schema = "id bigint, ts timestamp_ntz, lon double, lat double, to_lon double, to_lat double"
    result_df = pooling.match_shared_rides(
        create_local_dataframe(spark, rides, schema), "id"
    )
    assert_same_rows(result_df.collect(), brute_force_pairs(rides))


RIDE_SCHEMA = (
    "id bigint, ts timestamp_ntz, lon double, lat double, to_lon double, to_lat double"
)


def generate_rides_with_same_pickup(count, window_seconds):
    rng = random.Random(5)
    start = datetime(2012, 1, 5)
    timestamps = [
        start + timedelta(seconds=rng.randrange(window_seconds)) for _ in range(count)
    ]
    dropoffs = [
        (rng.uniform(-74.1, -73.9), rng.uniform(40.6, 40.8)) for _ in range(count)
    ]
    return [(i, timestamps[i], -74.0, 40.7, *dropoffs[i]) for i in range(count)]


def test_hot_pickup_point_checkpoints_rides_not_candidate_pairs(spark, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = pooling.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(pooling, "checkpoint", record_checkpoint)
    monkeypatch.setattr(pooling, "PAIRS_PER_TASK", 1000)
    rides = generate_rides_with_same_pickup(4000, 7200)
    result_df = pooling.match_shared_rides(
        create_local_dataframe(spark, rides, RIDE_SCHEMA), "id"
    )
    assert_same_rows(result_df.collect(), brute_force_pairs(rides))
    assert sum(df.count() for df in checkpointed_dfs) < 2.2 * len(rides)


def test_same_second_rides_are_matched_greedily_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rides = generate_rides_with_same_pickup(600, 4)
    result_df = pooling.match_shared_rides(
        create_local_dataframe(session, rides, RIDE_SCHEMA), "id"
    )
    assert_same_rows(result_df.collect(), brute_force_pairs(rides))


def test_no_move_or_merge_improves_district_modularity(spark, data_dir):
    edges = [
        (ride[6:8], ride[8:]) for ride in fetch_sql_rows(data_dir, fleet_sql.RIDES)
    ]
    assert_locally_optimal(
        sorted(collect_rows(fleet.trip_flow_districts(spark, data_dir))), edges
    )


def assert_locally_optimal(rows, edges):
    edges = [edge for edge in edges if edge[0] != edge[1]]
    assert {row[:2]: row[2] for row in rows} == Counter(
        cell for edge in edges for cell in edge
    )
    if not rows:
        return

    indexes = {row[:2]: i for i, row in enumerate(rows)}
    weights = np.zeros((len(rows), len(rows)))
    for src, dst in edges:
        weights[
            [indexes[src], indexes[dst]], [indexes[dst], indexes[src]]
        ] += 0.5 / len(edges)
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))
    districts = np.array([indexes[row[3:5]] for row in rows])
    membership = (districts[:, None] == np.unique(districts)).astype(float)
    assert list(membership.argmax(axis=0)) == list(np.unique(districts))

    district_matrix = membership.T @ modularity_matrix @ membership
    blocks = np.array(list(indexes)) // 10
    assert [row[5] for row in rows] == pytest.approx(
        [district_matrix.trace()] * len(rows)
    )
    assert (
        district_matrix.trace()
        >= modularity_matrix[(blocks[:, None] == blocks).all(axis=2)].sum() - 1e-12
    )
    assert (district_matrix - np.diag(district_matrix.diagonal())).max() < 1e-8
    gains = (modularity_matrix - np.diag(modularity_matrix.diagonal())) @ membership
    assert (gains.max(axis=1) - (gains * membership).sum(axis=1)).max() < 1e-8


def find_districts_on_large_grid(spark, edges):
    rides = [(*src, *dst) for src, dst in edges]
    rides_df = create_local_dataframe(spark, rides, "x int, y int, to_x int, to_y int")
    grid = Grid(0.001, Span(-90_000, 90_000), Span(-90_000, 90_000))
    return sorted(collect_rows(district_search.detect_flow_districts(rides_df, grid)))


def test_district_detection_scales_to_many_cells(spark):
    edges = [((x, y), (x, (y + 1) % 3)) for x in range(2000) for y in range(3)]
    rows = find_districts_on_large_grid(spark, edges)
    assert [row[:5] for row in rows] == [(x, y, 2, x, 0) for (x, y), _ in edges]
    assert rows[0][5] == pytest.approx(1 - 1 / 2000)


def test_distributed_district_search_is_locally_optimal(spark, monkeypatch):
    monkeypatch.setattr(district_search, "LINKS_PER_TASK", 60)
    monkeypatch.delattr(district_search, "_search_within_task")
    rng = random.Random(3)
    cells = [(rng.randrange(-15, 15), rng.randrange(-15, 15)) for _ in range(30)]
    edges = [(rng.choice(cells), rng.choice(cells)) for _ in range(90)]
    assert_locally_optimal(find_districts_on_large_grid(spark, edges), edges)


def test_district_assignments_do_not_oscillate_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(district_search, "LINKS_PER_TASK", 2)
    rows = find_districts_on_large_grid(spark, [((x, 0), (x, 50)) for x in (0, 50)])
    assert [row[:5] for row in rows] == [
        (x, y, 1, x, 0) for x in (0, 50) for y in (0, 50)
    ]


def test_district_search_does_not_rescan_links_on_each_iteration(spark, monkeypatch):
    scan_count = spark.sparkContext.accumulator(0.0)
    original_measured = district_search.measured

    def measure_with_scan_counter(df):
        monkeypatch.setattr(district_search, "measured", original_measured)
        links = original_measured(df)
        row_count = links.rows

        def count_scans(batches):
            for batch in batches:
                scan_count.add(len(batch) / row_count)
                yield batch

        return links.derive(links.frame.mapInArrow(count_scans, df.schema))

    monkeypatch.setattr(district_search, "LINKS_PER_TASK", 60)
    monkeypatch.setattr(district_search, "measured", measure_with_scan_counter)
    rng = random.Random(4)
    cells = [(rng.randrange(-15, 15), rng.randrange(-15, 15)) for _ in range(25)]
    edges = [(rng.choice(cells), rng.choice(cells)) for _ in range(70)]
    assert_locally_optimal(find_districts_on_large_grid(spark, edges), edges)
    assert 1 <= scan_count.value < 15


def test_ripleys_k_is_bounded_by_exact_values_at_nearby_radii(spark, data_dir):
    points = np.array(fetch_sql_rows(data_dir, density_sql.POSITIONS_IN_GRID)).reshape(
        -1, 2
    )
    distances = np.hypot(*(points[:, None] - points).T)
    count = len(points)
    rows = sorted(collect_rows(density.clustering_by_distance(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (radius_milli, count) for radius_milli in (1, 2, 5, 10, 20, 50) if count
    ]
    for radius_milli, _, estimate, excess in rows:
        low, high = (
            (distances <= scale * radius_milli / 1000).sum() - count
            for scale in (0.95, 1.05)
        )
        assert low <= round(estimate / 0.3321 * count * (count - 1)) <= high
        assert excess == pytest.approx(
            math.sqrt(estimate / math.pi) - radius_milli / 1000
        )

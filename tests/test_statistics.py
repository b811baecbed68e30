"""Test statistical significance calculations and hot spot pattern classification."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofmonth

from embergrid.functions.statistics import two_sided_normal_tail
from embergrid.grid import STUDY_GRID, Grid, Span, TimeAxis
from embergrid.operators import ordering
from embergrid.operators.history import classify_histories
from embergrid.plans import cells, cells_sql, history, history_sql
from embergrid.sources.scratch import create_local_dataframe
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def test_normal_tail_is_accurate_from_zero_to_extreme_z_scores(spark):
    scores = [
        0.0,
        1e-9,
        0.0014,
        0.0015,
        -1.96,
        500.0,
        *np.linspace(0.01, 12, 400).tolist(),
    ]
    scores_df = create_local_dataframe(spark, [(z,) for z in scores], "z double")
    for z, p_value in collect_rows(
        scores_df.select("z", two_sided_normal_tail(col("z")))
    ):
        assert p_value == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=1e-12, abs=0
        )


@pytest.mark.parametrize(
    "folder, one_task_rows", [("small_dir", 200_000), ("awkward_dir", 0)]
)
def test_q_values_match_benjamini_hochberg(
    request, spark, monkeypatch, folder, one_task_rows
):
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", one_task_rows)
    data_dir = request.getfixturevalue(folder)
    scored_rows = fetch_sql_rows(data_dir, cells_sql.GI_STAR)
    p = np.array(
        [max(math.erfc(abs(row[3]) / math.sqrt(2)), 1e-12) for row in scored_rows]
    )
    adjusted = p * len(p) / (p <= p[:, None]).sum(axis=1)
    q = np.where(p >= p[:, None], adjusted, np.inf).min(axis=1)
    expected = [
        (*row, p_i, q_i, q_i <= 0.05)
        for row, p_i, q_i in zip(scored_rows, p.tolist(), q.tolist())
    ]
    assert_same_rows(cells.significant_cells(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_monte_carlo_p_values_approximate_exact_p_values(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    counts = {
        row[:3]: row[3] for row in fetch_sql_rows(data_dir, cells_sql.CELL_COUNTS)
    }
    count_pmf = np.bincount(list(counts.values())) / STUDY_GRID.cells
    count_pmf[0] = 1 - count_pmf.sum()
    sum_pmfs = [np.ones(1)]
    for _ in range(26):
        sum_pmfs.append(np.convolve(sum_pmfs[-1], count_pmf))

    actual = sorted(collect_rows(cells.simulated_cell_significance(spark, data_dir)))
    assert [row[:3] for row in actual] == sorted(counts)
    for x, y, z, neighbor_sum, estimate in actual:
        neighbors = [
            (i, j, k)
            for i in range(max(x - 1, -7450), min(x + 1, -7370) + 1)
            for j in range(max(y - 1, 4050), min(y + 1, 4090) + 1)
            for k in range(max(z - 1, 1), min(z + 1, 31) + 1)
            if (i, j, k) != (x, y, z)
        ]
        assert neighbor_sum == sum(counts.get(cell, 0) for cell in neighbors)
        p = min(sum_pmfs[len(neighbors)][neighbor_sum:].sum(), 1)
        assert 0 < estimate <= 1 and abs(estimate - p) <= 0.002 + 4 * math.sqrt(
            p * (1 - p) / 999
        )
    assert (
        sorted(collect_rows(cells.simulated_cell_significance(spark, data_dir)))
        == actual
    )


def test_classify_histories_detects_each_pattern(spark):
    histories = {
        "new": [0] * 19 + [3],
        "consecutive": [0] * 15 + [3] * 5,
        "intensifying": list(range(2, 22)),
        "persistent": [3, 4] * 10,
        "diminishing": list(range(22, 2, -1)),
        "sporadic": [0, 3] * 10,
        "oscillating": [-3] + [0] * 18 + [3],
        "historical": [3] * 18 + [0, 0],
        "none": [3] * 10 + [0] * 10,
    }
    rows = [
        (x, sign, z, 1, float(sign * score))
        for x, scores in enumerate(histories.values())
        for sign in (1, -1)
        for z, score in enumerate(scores)
    ]
    grid = Grid(1.0, Span(0, 8), Span(-1, 1), TimeAxis(dayofmonth, Span(0, 19)))
    scores_df = create_local_dataframe(
        spark, rows, "x int, y int, z int, trips bigint, g_score double"
    )
    expected = [
        (x, sign, "none" if pattern == "none" else kind, pattern)
        for x, pattern in enumerate(histories)
        for sign, kind in ((1, "hot"), (-1, "cold"))
    ]
    classified_df = classify_histories(scores_df, grid).select(
        "x", "y", "kind", "pattern"
    )
    assert_same_rows(classified_df.collect(), expected)


def test_all_locations_are_classified_and_busiest_is_hot_every_day(spark, medium_dir):
    classified_rows = history.emerging_hot_spot_classes(spark, medium_dir).collect()
    expected_counts = fetch_sql_rows(medium_dir, history_sql.TRIPS_PER_PLACE)
    assert_same_rows([row[:3] for row in classified_rows], expected_counts)
    busiest = max(classified_rows, key=lambda row: row.trips)
    assert (busiest.kind, busiest.hot_days) == ("hot", 183)
    assert busiest.pattern in ("intensifying", "persistent", "diminishing")

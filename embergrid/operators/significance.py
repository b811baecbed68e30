"""Significance testing for hot spots: false discovery rate control and a Monte Carlo test."""

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from embergrid.functions.statistics import two_sided_normal_tail
from embergrid.grid import STUDY_GRID, Grid
from embergrid.operators.joins import lookup_join
from embergrid.operators.neighborhoods import block_size, compute_neighborhood_sums
from embergrid.operators.ordering import with_running_min, with_running_sum
from embergrid.sources.scratch import Measured, measured

SMALLEST_P_VALUE = 1e-12


def control_false_discoveries(scores: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return rows with a non-null ``g_score``, adding ``p_value``, ``q_value`` and ``significant``.

    Applies the Benjamini-Hochberg (1995) step-up procedure. It runs over the distinct p-values,
    since all cells with extreme scores are clamped to the same minimum.
    """
    p_value = col("p_value")
    clamped_p = greatest(two_sided_normal_tail(col("g_score")), lit(SMALLEST_P_VALUE))
    tested = measured(
        scores.filter(col("g_score").isNotNull()).withColumn("p_value", clamped_p)
    )
    p_value_counts = tested.frame.groupBy(p_value).count()
    ranked = with_running_sum(
        p_value_counts, [p_value], col("count"), "at_or_below", tested.rows
    )
    adjusted_p = p_value * tested.rows / col("at_or_below")
    q_values = with_running_min(
        ranked, [p_value.desc()], adjusted_p, "q_value", tested.rows
    )
    lookup = tested.derive(q_values.select(p_value, "q_value"))
    return lookup_join(tested.frame, lookup, ["p_value"]).select(
        *tested.frame.columns, "q_value", (col("q_value") <= alpha).alias("significant")
    )


def monte_carlo_p_values(
    cube: DataFrame, grid: Grid = STUDY_GRID, num_trials: int = 9_999, seed: int = 0
) -> DataFrame:
    """Estimate a Monte Carlo p-value for the trips surrounding each occupied cell.

    The p-value is the probability that random cells have at least as many trips as the cell's
    neighbors. Each trial samples one cell per neighbor, uniformly and with replacement from the
    whole grid. The outcome does not depend on the cell, so all cells share one set of trials.
    """
    cells = measured(
        compute_neighborhood_sums(cube, grid).select(
            *grid.axes,
            "trips",
            (block_size(grid) - 1).alias("draws"),
            (col("neighbor_trips") - col("trips")).alias("surrounding_trips"),
        )
    )
    join_keys = ["draws", "surrounding_trips"]
    observed = cells.frame.select(*join_keys, lit(0).alias("trial"))
    simulated = _simulate_trial_sums(cells, grid, num_trials, seed).select(
        *join_keys, lit(1).alias("trial")
    )
    upper_tail_window = Window.partitionBy("draws").orderBy(desc("surrounding_trips"))
    p_values = measured(
        observed.union(simulated)
        .groupBy(*join_keys)
        .agg(F.sum("trial").alias("trials"))
        .select(
            *join_keys,
            ((F.sum("trials").over(upper_tail_window) + 1) / (num_trials + 1)).alias(
                "p_value"
            ),
        )
    )
    tested = lookup_join(cells.frame, p_values, join_keys)
    return tested.select(*grid.axes, "surrounding_trips", "p_value")


def _simulate_trial_sums(
    cells: Measured, grid: Grid, num_trials: int, seed: int
) -> DataFrame:
    """Sum the trips in each trial's first ``draws`` cells, for every possible neighbor count."""
    widths = [{min(2, span.size), min(3, span.size)} for span in grid.spans.values()]
    neighbor_counts = sorted(
        {math.prod(shape) - 1 for shape in itertools.product(*widths)}
    )
    samples = (
        cells.frame.sparkSession.range(num_trials)
        .withColumn("draw", explode(sequence(lit(1), lit(max(neighbor_counts[-1], 1)))))
        .withColumn("cell", pmod(xxhash64("id", "draw", lit(seed)), lit(grid.cells)))
    )
    trip_counts = cells.derive(
        cells.frame.select(grid.cell_number().alias("cell"), "trips")
    )
    prefix_sums = (
        struct(
            lit(num_draws).cast("long").alias("draws"),
            F.sum(when(col("draw") <= num_draws, col("trips")).otherwise(0)).alias(
                "surrounding_trips"
            ),
        )
        for num_draws in neighbor_counts
    )
    sampled_trips = lookup_join(samples, trip_counts, ["cell"], "left").fillna(
        0, ["trips"]
    )
    return (
        sampled_trips.groupBy("id")
        .agg(array(*prefix_sums).alias("sums"))
        .select(inline("sums"))
    )

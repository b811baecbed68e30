"""Time series analysis per grid location: trends, streaks and hot spot classification.

A location is a cell's ``x`` and ``y``. Its series has one entry per time step, so group sizes are
bounded by the length of the time axis, regardless of the number of trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from embergrid.functions.statistics import CRITICAL_Z, mann_kendall
from embergrid.grid import Grid
from embergrid.operators.getis_ord import gi_star_full
from embergrid.sources.scratch import checkpoint

# Minimum fraction of time steps for a location to count as persistently hot or cold.
PERSISTENCE_THRESHOLD = 0.9


def fill_empty_steps(cube: DataFrame, grid: Grid, places: DataFrame) -> DataFrame:
    """Return every time step for each location in ``places``, filling missing ``trips`` with 0."""
    span = grid.time.span
    time_steps = explode(sequence(lit(span.first), lit(span.last)))
    panel = places.select("x", "y").distinct().withColumn("z", time_steps)
    return panel.join(cube.hint("merge"), grid.axes, "left").fillna(0, ["trips"])


def compute_cell_trends(cube: DataFrame, grid: Grid) -> DataFrame:
    """Classify each location's counts as ``rising``, ``falling`` or ``none`` (Mann-Kendall)."""
    cube = checkpoint(cube)
    test_results = (
        fill_empty_steps(cube, grid, places=cube)
        .groupBy("x", "y")
        .agg(
            F.sum("trips").alias("trips"), _collect_time_series("trips").alias("series")
        )
        .select("x", "y", "trips", mann_kendall(col("series")).alias("test"))
        .select("x", "y", "trips", "test.*")
    )
    z_score = col("z_score")
    trend = when(z_score >= CRITICAL_Z, "rising").when(
        z_score <= -CRITICAL_Z, "falling"
    )
    return test_results.withColumn("trend", trend.otherwise("none"))


def find_hot_streaks(scores: DataFrame, threshold: float = CRITICAL_Z) -> DataFrame:
    """Return each location's runs of consecutive time steps with ``g_score >= threshold``."""
    streak_id = col("z") - row_number().over(Window.partitionBy("x", "y").orderBy("z"))
    return (
        scores.filter(col("g_score") >= threshold)
        .withColumn("streak", streak_id)
        .groupBy("x", "y", "streak")
        .agg(
            F.min("z").alias("first_z"),
            F.max("z").alias("last_z"),
            count("*").cast("int").alias("steps"),
            F.sum("trips").alias("trips"),
            F.max("g_score").alias("peak_g"),
        )
        .drop("streak")
    )


def find_emerging_hot_spots(cube: DataFrame, grid: Grid) -> DataFrame:
    """Apply :func:`classify_histories` to full-grid Gi* scores, keeping locations with trips.

    Full-grid Gi* also scores a location's empty time steps, so the time series have no gaps.
    """
    return classify_histories(gi_star_full(cube, grid), grid).filter(col("trips") > 0)


def classify_histories(
    scores: DataFrame, grid: Grid, threshold: float = CRITICAL_Z
) -> DataFrame:
    """Assign each location a ``kind`` (``hot``, ``cold`` or ``none``) and a ``pattern``.

    ``scores`` must have a row for every time step of each location. The hot spot patterns are
    listed below, and the cold spot patterns are symmetric:

    * ``intensifying``, ``diminishing``, ``persistent``: hot in the final step and in nearly all
      steps, with scores that rise, fall, or show no significant trend (``trend_z``);
    * ``historical``: hot in nearly all steps, but not the final one;
    * ``oscillating``: hot in the final step, and cold in an earlier one;
    * ``new``: hot in the final step only;
    * ``consecutive``: hot in a single run that includes the final step;
    * ``sporadic``: hot in the final step, and intermittently before it.
    """
    span = grid.time.span
    score = col("g_score")
    conditions = {"hot": score >= threshold, "cold": score <= -threshold}
    agg_exprs = []
    for kind, condition in conditions.items():
        last_break = coalesce(F.max(when(~condition, col("z"))), lit(span.first - 1))
        agg_exprs.append(count_if(condition).cast("int").alias(f"{kind}_steps"))
        agg_exprs.append((span.last - last_break).alias(f"{kind}_run"))
    histories = (
        scores.fillna(0.0, ["g_score"])
        .groupBy("x", "y")
        .agg(
            F.sum("trips").alias("trips"),
            *agg_exprs,
            _collect_time_series("g_score").alias("series"),
        )
        .withColumn("trend_z", mann_kendall(col("series"))["z_score"])
    )

    def classify_pattern(kind: str, opposite_kind: str, trend_z: Column) -> Column:
        num_steps = col(f"{kind}_steps")
        final_run_length = col(f"{kind}_run")
        is_persistent = num_steps >= PERSISTENCE_THRESHOLD * span.size
        return (
            when(final_run_length == 0, when(is_persistent, "historical"))
            .when(is_persistent & (trend_z >= CRITICAL_Z), "intensifying")
            .when(is_persistent & (trend_z <= -CRITICAL_Z), "diminishing")
            .when(is_persistent, "persistent")
            .when(col(f"{opposite_kind}_steps") > 0, "oscillating")
            .when(num_steps == 1, "new")
            .when(num_steps == final_run_length, "consecutive")
            .otherwise("sporadic")
        )

    # A location's current state takes precedence over its historical state.
    hot_pattern = when(
        col("cold_run") == 0, classify_pattern("hot", "cold", col("trend_z"))
    )
    cold_pattern = classify_pattern("cold", "hot", -col("trend_z"))
    kind = (
        when(hot_pattern.isNotNull(), "hot")
        .when(cold_pattern.isNotNull(), "cold")
        .otherwise("none")
    )
    return histories.select(
        "x",
        "y",
        "trips",
        "hot_steps",
        "cold_steps",
        "trend_z",
        kind.alias("kind"),
        coalesce(hot_pattern, cold_pattern, lit("none")).alias("pattern"),
    )


def _collect_time_series(column: str) -> Column:
    return sort_array(collect_list(struct("z", column)))[column]

"""Detect short, local surges with the space-time permutation scan of Kulldorff et al. (2005).

A *window* is the square of cells within ``radius`` of a location, over ``steps`` time steps from
``first_z``. If location and time were independent, its expected count would be the square's overall
share of trips times the total trips in that period. Sums for all radii and durations are stored in
small arrays, so the cube is exploded once in space and once in time, not once per window shape.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    get,
    greatest,
    lit,
    log,
    posexplode,
    when,
)

from embergrid.grid import Grid
from embergrid.operators.cells import total_trips
from embergrid.operators.joins import lookup_join
from embergrid.operators.neighborhoods import (
    block_offsets,
    repartition_by_patch,
    explode_offsets,
)
from embergrid.operators.ordering import get_top_k_rows
from embergrid.sources.scratch import checkpoint, measured


def space_time_scan(
    cube: DataFrame, grid: Grid, max_radius: int = 2, max_steps: int = 3
) -> DataFrame:
    """Return the top-scoring window with excess trips for each location that has a trip.

    ``score`` is the log-likelihood ratio for the excess of ``observed`` over ``expected`` trips.
    Ties are broken by smallest radius, then shortest duration, then earliest start.
    """
    cube = checkpoint(cube)
    total = col("total")
    observed = col("observed")
    expected = col("expected")
    observed_outside = total - observed
    score = observed * log(observed / expected) + observed_outside * log(
        observed_outside / (total - expected)
    )
    scored = (
        _build_scan_windows(cube, grid, max_radius, max_steps)
        .withColumn("total", total_trips(cube))
        .withColumn(
            "expected", col("in_square").cast("double") * col("in_period") / total
        )
        .filter(observed > expected)
        .select(
            "x",
            "y",
            "radius",
            "first_z",
            "steps",
            observed,
            expected,
            score.alias("score"),
        )
    )
    order = [desc("score"), col("radius"), col("steps"), col("first_z")]
    return get_top_k_rows(scored, order, 1, by=["x", "y"]).drop("rank")


def _build_scan_windows(
    cube: DataFrame, grid: Grid, max_radius: int, max_steps: int
) -> DataFrame:
    """Build windows near trips, with ``observed`` and marginals ``in_square`` and ``in_period``."""
    trips = F.sum("trips").alias("trips")
    spatial_totals = _sum_by_radius(
        cube.groupBy("x", "y").agg(trips), grid.with_time(None), max_radius
    )
    centers = measured(
        spatial_totals.filter("by_radius[0] > 0").toDF("x", "y", "in_square")
    )
    period_totals = measured(
        _explode_window_starts(cube.groupBy("z").agg(trips), grid, max_steps)
        .groupBy("first_z")
        .agg(_sums_by_length(col("trips"), max_steps).alias("in_period"))
    )

    neighborhood_sums = lookup_join(
        _sum_by_radius(cube, grid, max_radius), centers, ["x", "y"], "semi"
    )
    sums = (
        _sums_by_length(col("by_radius")[r], max_steps) for r in range(max_radius + 1)
    )
    # One shuffle by location serves both the aggregation over time and the top-window selection.
    windows = (
        _explode_window_starts(neighborhood_sums.repartition("x", "y"), grid, max_steps)
        .groupBy("x", "y", "first_z")
        .agg(array(*sums).alias("by_radius"))
    )
    return (
        lookup_join(
            lookup_join(windows, centers, ["x", "y"]), period_totals, ["first_z"]
        )
        .select("*", posexplode("by_radius").alias("radius", "by_length"))
        .select("*", posexplode("by_length").alias("last_lag", "observed"))
        .filter(col("first_z") + col("last_lag") <= grid.time.span.last)
        .withColumns(
            {
                "steps": col("last_lag") + 1,
                "in_square": get("in_square", "radius"),
                "in_period": get("in_period", "last_lag"),
            }
        )
    )


def _sum_by_radius(cube: DataFrame, grid: Grid, max_radius: int) -> DataFrame:
    """Compute ``by_radius``, the trip totals within a spatial radius of 0, 1, ... of each cell."""
    distance = greatest(F.abs("dx"), F.abs("dy"))
    sums = (
        F.sum(when(distance <= r, col("trips")).otherwise(0))
        for r in range(max_radius + 1)
    )
    exploded = explode_offsets(
        repartition_by_patch(cube, grid), grid, block_offsets(2, max_radius)
    )
    return exploded.groupBy(*grid.axes).agg(array(*sums).alias("by_radius"))


def _explode_window_starts(frame: DataFrame, grid: Grid, max_steps: int) -> DataFrame:
    """Explode each row by the starts of its windows, with ``first_z`` equal to ``z - lag``."""
    lagged = frame.withColumn("lag", explode(lit(list(range(max_steps)))))
    with_starts = lagged.withColumn("first_z", col("z") - col("lag"))
    return with_starts.filter(col("first_z") >= grid.time.span.first)


def _sums_by_length(value: Column, max_steps: int) -> Column:
    lags = range(max_steps)
    return array(
        *(F.sum(when(col("lag") <= last_lag, value).otherwise(0)) for last_lag in lags)
    )

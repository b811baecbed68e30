"""Binning and aggregation of events into a sparse cube of counts per grid cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
)

from embergrid.functions.binning import cell_index
from embergrid.functions.geometry import Box
from embergrid.functions.numeric import exact_product
from embergrid.grid import CELL_STEP, DAY_OF_MONTH, STUDY_GRID, Grid, TimeAxis
from embergrid.operators.projection import evaluate_once


def cell_indexes(step: float) -> dict[str, Column]:
    """Return expressions for a point's ``x`` and ``y`` cell indexes."""
    return {"x": expr(cell_index("lon", step)), "y": expr(cell_index("lat", step))}


def bin_space(points: DataFrame, step: float = CELL_STEP) -> DataFrame:
    """Add the cell index columns ``x`` and ``y``."""
    return points.withColumns(cell_indexes(step))


def bin_time(
    events: DataFrame, axis: TimeAxis = DAY_OF_MONTH, into: str = "z"
) -> DataFrame:
    """Add a column with the time step of ``ts`` on the given axis."""
    return events.withColumn(into, axis.step_of(col("ts")))


def assign_cells(events: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Add an index column for each grid axis, without filtering out-of-bounds cells."""
    time_index = {"z": grid.time.step_of(col("ts"))} if grid.time else {}
    return evaluate_once(events, cell_indexes(grid.step) | time_index)


def clip_to_grid(cells: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Keep the rows whose cell indexes are within the grid's inclusive bounds."""
    return cells.filter(grid.contains())


def events_in_grid(events: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Return the events inside the grid, with their cell indexes.

    A filter on cell indexes cannot be pushed down to a Parquet scan, so the raw coordinates are
    first filtered by the grid's bounding box plus a one-cell margin. This also drops NaN and
    infinite coordinates.
    """
    bounding_box = Box.from_numbers(grid.surroundings(margin=1))
    candidates = events.filter(bounding_box.contains(col("lon"), col("lat")))
    return clip_to_grid(assign_cells(candidates, grid), grid)


def cell_counts(
    events: DataFrame,
    grid: Grid = STUDY_GRID,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Build the cube by counting ``trips`` in every occupied cell, per ``by`` group.

    If an integer ``weight`` is given, ``trips`` is its sum. Partial aggregation runs before the
    shuffle, so a cell that holds most of the events does not cause skew.
    """
    trips = count("*") if weight is None else F.sum(weight)
    return (
        events_in_grid(events, grid).groupBy(*by, *grid.axes).agg(trips.alias("trips"))
    )


def total_trips(cube: DataFrame) -> Column:
    """Return the sum of ``trips`` over a cube as a scalar subquery."""
    return cube.agg(F.sum("trips")).scalar()


def all_cells(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return one row for every grid cell."""
    indexes = grid.cell_at(col("id"))
    return spark.range(grid.cells).select(
        *(index.alias(axis) for axis, index in indexes.items())
    )


def grid_stats(
    cube: DataFrame, num_cells: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and population standard deviation of ``trips``, including empty cells.

    ``avg`` and ``stddev_pop`` would cover only the occupied cells. ``num_cells`` is the total cell
    count, and may be an expression over the ``by`` columns if grid sizes differ between groups.
    """
    trips = col("trips")
    sums = cube.groupBy(*by).agg(
        count("*").alias("occupied"),
        coalesce(F.sum(trips), lit(0)).alias("total"),
        coalesce(F.sum(exact_product(trips, trips)), lit(0)).alias("sum_squares"),
    )
    n = lit(num_cells).cast("long")
    mean = col("total") / n
    variance = col("sum_squares").cast("double") / n - mean * mean
    return sums.select(
        *by,
        n.alias("cells"),
        "occupied",
        "total",
        "sum_squares",
        mean.alias("mean"),
        sqrt(greatest(variance, lit(0.0))).alias("std"),
    )


def with_grid_stats(
    df: DataFrame, stats: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cells``, ``mean`` and ``std`` from :func:`grid_stats` to every row.

    When both inputs derive from the same cube, Spark reuses its shuffle and scans the events once.
    """
    stat_cols = ["cells", "mean", "std"]
    if by:
        # A struct join key is null-safe and adds no filter that would prevent shuffle reuse.
        join_key = struct(*by).alias("_group")
        return (
            df.select("*", join_key)
            .join(stats.select(join_key, *stat_cols), "_group")
            .drop("_group")
        )
    with_stats = df.withColumn("_stats", stats.select(struct(*stat_cols)).scalar())
    return with_stats.select(
        *df.columns, *(col("_stats")[name].alias(name) for name in stat_cols)
    )

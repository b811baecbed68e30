"""Spatial autocorrelation statistics: Moran's I and the Getis-Ord General G."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, try_divide, when

from embergrid.functions.numeric import exact_product
from embergrid.grid import STUDY_GRID, Grid
from embergrid.operators.cells import grid_stats, with_grid_stats
from embergrid.operators.neighborhoods import block_size, compute_neighborhood_sums


def local_moran(cube: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Compute Anselin's local Moran statistic for every occupied cell.

    ``neighbor_mean`` is the mean of the adjacent grid cells, including empty ones. ``quadrant``
    compares first the cell and then that mean with the grid mean: ``HH`` is a high value among
    high neighbours and ``HL`` is a high outlier among low neighbours.
    """

    def classify_level(value: Column) -> Column:
        return when(value > col("mean"), "H").otherwise("L")

    trips = col("trips")
    mean = col("mean")
    std = col("std")
    neighbor_mean = (col("neighbor_trips") - trips) / (block_size(grid) - 1)
    return with_grid_stats(
        compute_neighborhood_sums(cube, grid), grid_stats(cube, grid.cells)
    ).select(
        *grid.axes,
        trips,
        neighbor_mean.alias("neighbor_mean"),
        try_divide((trips - mean) * (neighbor_mean - mean), std * std).alias("moran_i"),
        concat(classify_level(trips), classify_level(neighbor_mean)).alias("quadrant"),
    )


def global_clustering(cube: DataFrame, grid: Grid, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``moran_i`` and ``general_g`` over all grid cells, per ``by`` group.

    Both are sums over pairs of adjacent cells, including empty ones. When the sums are expanded,
    the empty cells contribute only constant terms, so only occupied cells are processed.
    """
    n = grid.cells
    num_ordered_pairs = -n + math.prod(
        3 * span.size - (0 if axis == "z" and grid.wraps else 2)
        for axis, span in grid.spans.items()
    )
    trips = col("trips")
    sums = (
        compute_neighborhood_sums(cube, grid, by)
        .groupBy(*by)
        .agg(
            F.sum(trips).alias("trips"),
            F.sum(exact_product(trips, trips)).alias("squares"),
            F.sum(exact_product(trips, col("neighbor_trips") - trips)).alias(
                "products"
            ),
            F.sum(trips * (block_size(grid) - 1)).alias("trips_in_pairs"),
        )
    )
    mean = trips / n
    sum_products = col("products").cast("double")
    sum_squares = col("squares")
    total_squared = exact_product(trips, trips)
    covariation = (
        sum_products
        - 2 * mean * col("trips_in_pairs")
        + num_ordered_pairs * mean * mean
    )
    variation = (sum_squares * n - total_squared).cast("double") / n
    return sums.select(
        *by,
        trips,
        try_divide(covariation * n, variation * num_ordered_pairs).alias("moran_i"),
        try_divide(sum_products, (total_squared - sum_squares).cast("double")).alias(
            "general_g"
        ),
    )

"""Heatmap surfaces: kernel density estimates and tile count pyramids."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    inline,
    lit,
    rint,
    struct,
)

from embergrid.functions.numeric import shift_right
from embergrid.grid import Grid
from embergrid.operators.cells import bin_space, clip_to_grid
from embergrid.operators.neighborhoods import block_offsets
from embergrid.operators.zones import filter_points_in_rectangle

WORLD_BOUNDS = (-180.0, -90.0, 180.0, 90.0)


def kernel_density(points: DataFrame, grid: Grid, bandwidth: float) -> DataFrame:
    """Returns the kernel density, ``heat``, at grid nodes ``(x * step, y * step)`` where positive.

    A point at distance ``d < bandwidth`` contributes the quartic kernel weight
    ``(1 - (d / bandwidth)^2)^2``. Points are grouped by nearest node, with one aggregate per
    surrounding node, to avoid exploding the input. This suits a bandwidth of a few steps; for a
    wider one, use a coarser grid.
    """
    step = grid.step
    radius = math.ceil(bandwidth / step - 0.5)
    snapped = filter_points_in_rectangle(points, grid.surroundings(radius + 1))
    squared_deltas = {}
    for axis, coord_col in (("x", "lon"), ("y", "lat")):
        snapped = snapped.withColumn(axis, rint(col(coord_col) / step).cast("int"))
        for offset in range(-radius, radius + 1):
            delta = ((col(axis) + offset) * step - col(coord_col)) / bandwidth
            squared_deltas[f"{axis}{offset + radius}"] = delta * delta

    kernel_sums = []
    for dx, dy in block_offsets(2, radius):
        kernel_base = greatest(
            1 - col(f"x{dx + radius}") - col(f"y{dy + radius}"), lit(0.0)
        )
        kernel_sums.append(struct(lit(dx), lit(dy), F.sum(kernel_base * kernel_base)))
    per_node = (
        snapped.withColumns(squared_deltas)
        .groupBy("x", "y")
        .agg(array(*kernel_sums).alias("stamp"))
    )
    contributions = per_node.select(
        "x", "y", inline("stamp").alias("dx", "dy", "heat")
    ).withColumns({"x": col("x") + col("dx"), "y": col("y") + col("dy")})
    positive_contributions = clip_to_grid(contributions, grid).filter(col("heat") > 0)
    return positive_contributions.groupBy("x", "y").agg(F.sum("heat").alias("heat"))


def build_tile_pyramid(
    points: DataFrame, step: float = 0.001, levels: int = 8
) -> DataFrame:
    """Counts ``pickups`` per tile at nested zoom levels, for points within ``WORLD_BOUNDS``.

    Level 0 tiles are ``step`` degrees wide, and the width doubles with each level.
    ``intensity`` is a tile's count divided by the maximum count at its level.
    """
    base_counts = (
        bin_space(filter_points_in_rectangle(points, WORLD_BOUNDS), step)
        .groupBy("x", "y")
        .count()
    )
    level = col("level")
    tiles = (
        base_counts.withColumn("level", explode(lit(list(range(levels)))))
        .groupBy(
            level, *(shift_right(col(axis), level).alias(axis) for axis in ("x", "y"))
        )
        .agg(F.sum("count").alias("pickups"))
    )
    max_per_level = tiles.groupBy(level).agg(F.max("pickups").alias("highest"))
    return tiles.join(broadcast(max_per_level), "level").select(
        *tiles.columns, (col("pickups") / col("highest")).alias("intensity")
    )

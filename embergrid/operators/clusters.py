"""Clustering of grid cells into hot regions, density clusters and demand peak basins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct, when

from embergrid.functions.statistics import CRITICAL_Z
from embergrid.grid import Grid
from embergrid.operators.cells import clip_to_grid, total_trips
from embergrid.operators.components import connected_components
from embergrid.operators.joins import lookup_join
from embergrid.operators.neighborhoods import (
    Offset,
    block_offsets,
    repartition_by_patch,
    compute_neighborhood_sums,
    explode_offsets,
    is_zero_offset,
)
from embergrid.sources.scratch import checkpoint, measured

# Pointer jumps between checkpoints. A pass of n jumps multiplies the distance covered by n + 1.
_POINTER_JUMPS_PER_PASS = 7


def label_connected_cells(
    cells: DataFrame, grid: Grid, offsets: Sequence[Offset]
) -> DataFrame:
    """Add ``component``, the minimum cell number in each cell's connected component.

    ``offsets`` define adjacency and must be symmetric. ``Grid.cell_at`` converts the number back
    to cell indexes.
    """
    nodes = measured(cells.withColumn("node", grid.cell_number()))
    forward_offsets = [offset for offset in offsets if offset > (0,) * len(offset)]
    node_coords = nodes.frame.select(*grid.axes, "node")
    neighbors = explode_offsets(
        node_coords.withColumnRenamed("node", "src"), grid, forward_offsets
    )
    targets = nodes.derive(node_coords.withColumnRenamed("node", "dst"))
    components = connected_components(lookup_join(neighbors, targets, grid.axes))
    labeled = nodes.frame.join(components, "node", "left")
    return labeled.select(
        *cells.columns, coalesce("component", "node").alias("component")
    )


def find_hot_regions(
    scores: DataFrame, grid: Grid, threshold: float = CRITICAL_Z
) -> DataFrame:
    """Return one row per connected space-time region of cells with ``g_score >= threshold``.

    A region is identified by its first cell (``first_z``, ``x``, ``y``). Each row also has the last
    time step ``last_z``, the number of ``cells``, total ``trips`` and maximum score ``peak_g``.
    """
    hot_cells = scores.filter(col("g_score") >= threshold).select(
        *grid.axes, "trips", "g_score"
    )
    return (
        label_connected_cells(hot_cells, grid, block_offsets(3))
        .groupBy("component")
        .agg(
            F.max("z").alias("last_z"),
            count("*").alias("cells"),
            F.sum("trips").alias("trips"),
            F.max("g_score").alias("peak_g"),
        )
        .withColumns(grid.cell_at(col("component")))
        .withColumnRenamed("z", "first_z")
        .select("first_z", "x", "y", "last_z", "cells", "trips", "peak_g")
    )


def find_density_clusters(
    cube: DataFrame,
    grid: Grid,
    radius: int = 3,
    min_trips: int = 5,
    density_divisor: int = 2000,
) -> DataFrame:
    """Run DBSCAN on a 2D grid's occupied cells, adding ``role``, ``cluster_x`` and ``cluster_y``.

    A cell is ``core`` if the cells within ``radius`` hold at least ``min_trips`` trips and at
    least ``1 / density_divisor`` of all trips. Core cells connected within ``radius`` form a
    cluster, identified by its first cell. Other cells within ``radius`` of a core cell are
    ``border`` cells of the first such cluster; the rest are ``noise``.
    """
    offsets = [
        (dx, dy)
        for dx, dy in block_offsets(2, radius)
        if dx * dx + dy * dy <= radius**2
    ]
    cube = checkpoint(cube)
    density = col("around")
    core_cells = (
        explode_offsets(repartition_by_patch(cube, grid), grid, offsets)
        .groupBy("x", "y")
        .agg(
            F.sum("trips").alias("around"),
            bool_or(is_zero_offset(grid.axes)).alias("occupied"),
        )
        .filter(
            col("occupied")
            & (density >= min_trips)
            & (density * density_divisor >= total_trips(cube))
        )
    )
    assignments = (
        explode_offsets(
            label_connected_cells(core_cells.select("x", "y"), grid, offsets),
            grid,
            offsets,
        )
        .groupBy("x", "y")
        .agg(
            F.min("component").alias("cluster"),
            bool_or(is_zero_offset(grid.axes)).alias("is_core"),
        )
    )
    role = (
        when(col("is_core"), "core").when(~col("is_core"), "border").otherwise("noise")
    )
    cluster_cell = grid.cell_at(col("cluster"))
    return cube.join(assignments, ["x", "y"], "left").select(
        *cube.columns,
        role.alias("role"),
        cluster_cell["x"].alias("cluster_x"),
        cluster_cell["y"].alias("cluster_y"),
    )


def assign_peak_basins(cube: DataFrame, grid: Grid) -> DataFrame:
    """Assign each occupied 2D cell to a peak by hill climbing: ``peak_x``, ``peak_y``, ``hops``.

    ``height`` is the trip count of a cell's 3 x 3 neighbourhood. Each step moves to the highest
    occupied cell in that neighbourhood, breaking ties by lowest x, then y.
    """
    heights = compute_neighborhood_sums(cube, grid).withColumnRenamed(
        "neighbor_trips", "height"
    )
    nodes = measured(heights.withColumn("node", grid.cell_number()))
    candidate = struct((-col("height")).alias("depth"), col("node").alias("target"))
    candidates = repartition_by_patch(
        nodes.frame.select("x", "y", candidate.alias("offer")), grid
    )
    best_neighbors = (
        clip_to_grid(explode_offsets(candidates, grid, block_offsets(2)), grid)
        .groupBy(grid.cell_number().alias("node"))
        .agg(
            F.min("offer").alias("best"),
            bool_or(is_zero_offset(grid.axes)).alias("occupied"),
        )
        .filter("occupied")
    )
    roots = _resolve_roots(best_neighbors.select("node", "best.target"))
    peak = grid.cell_at(col("target"))
    return lookup_join(roots, nodes, ["node"]).select(
        "x",
        "y",
        "trips",
        "height",
        peak["x"].alias("peak_x"),
        peak["y"].alias("peak_y"),
        "hops",
    )


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``target`` to its self-referencing root in O(log n) pointer-jumping passes."""
    is_root = col("target") == col("node")
    paths = measured(
        pointers.withColumns({"hops": (~is_root).cast("int"), "done": is_root})
    )
    while not paths.frame.filter(~col("done")).isEmpty():
        jump_table = paths.derive(
            paths.frame.toDF("target", "next", "more_hops", "arrived")
        )
        extended_paths = paths.frame
        for _ in range(_POINTER_JUMPS_PER_PASS):
            extended_paths = lookup_join(extended_paths, jump_table, ["target"]).select(
                "node",
                col("next").alias("target"),
                (col("hops") + col("more_hops")).alias("hops"),
                col("arrived").alias("done"),
            )
        paths = paths.derive(checkpoint(extended_paths))
    return paths.frame.drop("done")

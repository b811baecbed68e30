"""Neighbourhood sums over grid cells, with cost linear in the number of occupied cells.

Instead of comparing cells pairwise, each cell's count is replicated to a fixed number of
neighbouring cells and then aggregated by target cell.
"""

import itertools
from collections.abc import Sequence
from functools import reduce
from operator import and_, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from embergrid.grid import STUDY_GRID, Grid
from embergrid.operators.cells import all_cells, clip_to_grid
from embergrid.operators.ordering import get_top_k_rows

Offset = tuple[int, ...]

# On a grid with more cells than this, the cube may be nearly as large as the event table, and
# shuffling 27 rows per cell would be the bottleneck. Such grids are aggregated in chunks instead.
SCATTER_CELLS = 20_000_000
# Maximum number of cells per chunk, which bounds the memory used by each task.
BRICK_CELLS = 2**21
# A patch spans 8 x 8 spatial cells and 256 time steps.
_PATCH_BITS = {"x": 3, "y": 3, "z": 8}


def block_offsets(dimensions: int, radius: int = 1) -> list[Offset]:
    """Return all offsets of at most ``radius`` on each axis, including the zero offset."""
    return list(itertools.product(range(-radius, radius + 1), repeat=dimensions))


def explode_offsets(
    cells: DataFrame, grid: Grid, offsets: Sequence[Offset]
) -> DataFrame:
    """Replicate every row once per offset, shifting its cell coordinates by that offset.

    The offset is stored in ``dx``, ``dy`` and, for 3D offsets, ``dz``. Shifted cells can fall
    outside the grid, except along a cyclic time axis.
    """
    axes = grid.axes[: len(offsets[0])]
    offsets_sql = ", ".join(
        f"struct({', '.join(map(str, offset))})" for offset in offsets
    )
    offset_cols = inline(expr(f"array({offsets_sql})")).alias(
        *(f"d{axis}" for axis in axes)
    )
    shifted = {axis: col(axis) + col(f"d{axis}") for axis in axes}
    if grid.wraps and "z" in shifted:
        span = grid.time.span
        if len({offset[2] for offset in offsets}) > span.size:
            raise ValueError(
                "The neighbourhood is longer than the time axis that it wraps over"
            )
        shifted["z"] = pmod(shifted["z"] - span.first, lit(span.size)) + span.first
    return cells.select("*", offset_cols).withColumns(shifted)


def repartition_by_patch(
    cells: DataFrame, grid: Grid, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition small patches of adjacent cells across all cores before :func:`explode_offsets`.

    This co-locates most exploded rows for partial aggregation before the next shuffle. The
    partition count is fixed because adaptive execution would base it on the pre-explode size.
    """
    patch_keys = [shiftright(axis, _PATCH_BITS[axis]) for axis in grid.axes]
    return cells.repartition(
        cells.sparkSession.sparkContext.defaultParallelism, *by, *patch_keys
    )


def is_zero_offset(axes: Sequence[str]) -> Column:
    """Return whether a row produced by :func:`explode_offsets` is in its original cell."""
    return reduce(and_, (col(f"d{axis}") == 0 for axis in axes))


def block_size(grid: Grid) -> Column:
    """Return the number of grid cells, occupied or not, within one step of a row's cell."""

    def count_along_axis(axis: str) -> Column:
        span, index = grid.spans[axis], col(axis)
        if axis == "z" and grid.wraps:
            return lit(3)
        return 1 + (index > span.first).cast("int") + (index < span.last).cast("int")

    return reduce(mul, map(count_along_axis, grid.axes)).cast("long")


def find_neighbor_pairs(cube: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Return every ordered pair of adjacent occupied cells, including self-pairs.

    The neighbour's coordinates are in ``nx``, ``ny``, ``nz`` and its count in ``neighbor_trips``.
    """
    neighbors = cube.select(
        *grid.axes,
        *(col(axis).alias(f"n{axis}") for axis in grid.axes),
        col("trips").alias("neighbor_trips"),
    )
    occupied = cube.filter(col("trips") > 0).select(*grid.axes)
    return explode_offsets(neighbors, grid, block_offsets(len(grid.axes))).join(
        occupied, grid.axes
    )


def compute_expanded_neighborhood_sums(
    cube: DataFrame, grid: Grid, by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`compute_neighborhood_sums`, but include empty cells adjacent to occupied ones.

    The empty cells have null ``trips`` and may lie just outside the grid.
    """
    return (
        explode_offsets(
            repartition_by_patch(cube, grid, by), grid, block_offsets(len(grid.axes))
        )
        .groupBy(*by, *grid.axes)
        .agg(
            F.max(when(is_zero_offset(grid.axes), col("trips"))).alias("trips"),
            F.sum("trips").alias("neighbor_trips"),
            count("*").alias("neighbors"),
        )
    )


def compute_neighborhood_sums(
    cube: DataFrame, grid: Grid = STUDY_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the cells within one step of each occupied cell, including the cell itself.

    ``neighbor_trips`` sums their trips and ``neighbors`` counts the *occupied* cells.
    """
    if grid.cells > SCATTER_CELLS and not grid.wraps:
        return _sum_neighborhoods_by_chunk(
            cube.select(*by, *grid.axes, "trips"), grid.axes, by
        )
    return compute_expanded_neighborhood_sums(cube, grid, by).filter(
        col("trips").isNotNull()
    )


def compute_full_neighborhood_sums(
    cube: DataFrame, grid: Grid = STUDY_GRID
) -> DataFrame:
    """Compute neighbourhood sums for *every* grid cell, counting empty cells as neighbours."""
    sums = clip_to_grid(compute_expanded_neighborhood_sums(cube, grid), grid)
    return (
        all_cells(cube.sparkSession, grid)
        .join(sums.hint("merge"), grid.axes, "left")
        .fillna(0, ["trips", "neighbor_trips"])
        .withColumn("neighbors", block_size(grid))
    )


def get_top_neighborhoods(
    cube: DataFrame, grid: Grid = STUDY_GRID, k: int = 20
) -> DataFrame:
    """Return the top ``k`` occupied cells by ``neighbor_trips``, with their ``rank``."""
    order = [desc("neighbor_trips"), *map(col, grid.axes)]
    return get_top_k_rows(compute_neighborhood_sums(cube, grid), order, k)


def _sum_neighborhoods_by_chunk(
    cube: DataFrame, axes: list[str], by: Sequence[str]
) -> DataFrame:
    """Sum neighbourhoods per chunk, replicating only boundary cells to adjacent chunks."""
    side = round(BRICK_CELLS ** (1 / len(axes)))
    replicated = cube
    for axis in axes:
        first, last = (floor((col(axis) + step) / side) for step in (-1, 1))
        replicated = replicated.withColumn(
            f"_brick_{axis}", explode(sequence(first, last))
        )
    schema = (
        StructType(list(cube.schema))
        .add("neighbor_trips", "long")
        .add("neighbors", "long")
    )
    chunks = replicated.groupBy(*by, *(f"_brick_{axis}" for axis in axes))
    return chunks.applyInArrow(
        lambda chunk: _sum_chunk_neighborhoods(chunk, axes, side), schema
    )


def _sum_chunk_neighborhoods(chunk: pa.Table, axes: list[str], side: int) -> pa.Table:
    """Sum neighbourhoods with prefix sums, sorting cells so last-axis neighbours are contiguous."""
    padded_side = side + 2
    key = np.zeros(chunk.num_rows, dtype=np.int64)
    is_owned = np.ones(chunk.num_rows, dtype=bool)
    for axis in axes:
        local_coords = (
            chunk[axis].to_numpy() - chunk[f"_brick_{axis}"].to_numpy() * side
        )
        is_owned &= (local_coords >= 0) & (local_coords < side)
        key = key * padded_side + local_coords + 1
    order = np.argsort(key)
    sorted_keys = key[order]
    prefix_sums = np.concatenate([[0], np.cumsum(chunk["trips"].to_numpy()[order])])

    owned_idx = order[is_owned[order]]
    strides = padded_side ** np.arange(len(axes) - 1, 0, -1)
    centers = (np.array(block_offsets(len(axes) - 1)) @ strides)[:, None] + key[
        owned_idx
    ]
    start = sorted_keys.searchsorted(centers - 1)
    stop = sorted_keys.searchsorted(centers + 2)
    neighbor_trips = (prefix_sums[stop] - prefix_sums[start]).sum(axis=0)
    return (
        chunk.drop_columns([f"_brick_{axis}" for axis in axes])
        .take(owned_idx)
        .append_column("neighbor_trips", pa.array(neighbor_trips))
        .append_column("neighbors", pa.array((stop - start).sum(axis=0)))
    )

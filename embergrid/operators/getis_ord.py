"""Hot spot detection with the Getis-Ord Gi* statistic.

Gi* is a z-score comparing the trips in a cell's neighbourhood with the count expected under a
uniform distribution. :func:`gi_star` scores only *occupied* cells and counts only those as
neighbours, so that water and parks do not lower the scores of adjacent streets.
:func:`gi_star_full` is the standard form, which includes every grid cell.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from embergrid.functions.statistics import gi_star_score
from embergrid.grid import STUDY_GRID, Grid
from embergrid.operators import neighborhoods
from embergrid.operators.cells import (
    cell_counts,
    cell_indexes,
    events_in_grid,
    grid_stats,
    with_grid_stats,
)
from embergrid.operators.joins import lookup_join
from embergrid.operators.ordering import get_top_k_rows, with_position
from embergrid.sources.scratch import Measured, measured

TOP_CELLS = 50
_RANKED_CELL_BYTES = 48


def gi_star(
    cube: DataFrame, grid: Grid = STUDY_GRID, by: Sequence[str] = ()
) -> DataFrame:
    """Compute neighbourhood sums and ``g_score`` for every occupied cell, per ``by`` group.

    The score is null where it is undefined, for example when all cells have the same count.
    """
    sums = neighborhoods.compute_neighborhood_sums(cube, grid, by)
    return _with_g_score(sums, grid_stats(cube, grid.cells, by), by)


def gi_star_full(cube: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Compute Gi* for every grid cell, counting empty cells as neighbours."""
    return _with_g_score(
        neighborhoods.compute_full_neighborhood_sums(cube, grid),
        grid_stats(cube, grid.cells),
    )


def gi_star_distance_weighted(
    cube: DataFrame, grid: Grid = STUDY_GRID, radius: int = 2
) -> DataFrame:
    """Compute Gi* over occupied cells within ``radius``, weighted by ``1 / (1 + distance)``."""
    deltas = [col(f"d{axis}") for axis in grid.axes]
    weight = 1 / (1 + sqrt(sum(delta * delta for delta in deltas)))
    offsets = neighborhoods.block_offsets(len(grid.axes), radius)
    sums = (
        neighborhoods.explode_offsets(
            neighborhoods.repartition_by_patch(cube, grid), grid, offsets
        )
        .groupBy(*grid.axes)
        .agg(
            F.sum(weight * col("trips")).alias("weighted_trips"),
            F.sum(weight).alias("weight_sum"),
            F.sum(weight * weight).alias("squared_weights"),
            bool_or(neighborhoods.is_zero_offset(grid.axes)).alias("occupied"),
        )
        .filter("occupied")
    )
    input_cols = (
        "weighted_trips",
        "weight_sum",
        "cells",
        "mean",
        "std",
        "squared_weights",
    )
    score = gi_star_score(*map(col, input_cols)).alias("g_score")
    with_stats = with_grid_stats(sums, grid_stats(cube, grid.cells))
    return with_stats.select(*grid.axes, "weighted_trips", "weight_sum", score)


def top_cells(
    scores: DataFrame, k: int = TOP_CELLS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` scores with ``rank``. Nulls sort last; ties go to the lowest cell."""
    axes = [col(axis) for axis in ("x", "y", "z") if axis in scores.columns]
    return get_top_k_rows(scores, [desc_nulls_last("g_score"), *axes], k, by)


def hot_cells(
    events: DataFrame,
    grid: Grid = STUDY_GRID,
    k: int = TOP_CELLS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``rank``, indexes and ``g_score`` of the top ``k`` cells, overall or per group."""
    ranked = top_cells(gi_star(cell_counts(events, grid, by), grid, by), k, by)
    return ranked.select(*by, "rank", *grid.axes, "g_score")


def filter_hot_cell_events(
    events: DataFrame, grid: Grid = STUDY_GRID, k: int = TOP_CELLS
) -> DataFrame:
    """Return the events in the top ``k`` cells by Gi*, with each cell's indexes and ``rank``."""
    top_k_cells = Measured(
        hot_cells(events, grid, k).drop("g_score"), k, k * _RANKED_CELL_BYTES
    )
    return lookup_join(events_in_grid(events, grid), top_k_cells, grid.axes)


def rank_hot_cells_by_grid(
    events: DataFrame, grids: Mapping[int | str, Grid], label: str, k: int = TOP_CELLS
) -> DataFrame:
    """Compute :func:`hot_cells` for several grids that share a time axis, in a single scan.

    The ``label`` column identifies each row's grid by its key in ``grids``.
    """
    first_grid = next(iter(grids.values()))
    if first_grid.time is None or any(
        grid.time != first_grid.time for grid in grids.values()
    ):
        raise ValueError("The grids must share one time axis")

    def build_grid_case(value_fn: Callable[[Grid], Column | int]) -> Column:
        branches = (
            when(col(label) == key, value_fn(grid)) for key, grid in grids.items()
        )
        return coalesce(*branches)

    cell_structs = (
        struct(lit(key), *cell_indexes(g.step).values()) for key, g in grids.items()
    )
    cube = (
        events.withColumn("z", first_grid.time.step_of(col("ts")))
        .select(inline(array(*cell_structs)).alias(label, "x", "y"), "z")
        .filter(build_grid_case(Grid.contains))
        .groupBy(label, *first_grid.axes)
        .agg(count("*").alias("trips"))
    )
    stats = grid_stats(cube, build_grid_case(lambda grid: grid.cells), [label])
    scores = _with_g_score(
        neighborhoods.compute_neighborhood_sums(cube, first_grid, [label]),
        stats,
        [label],
    )
    return top_cells(scores, k, [label]).select(
        label, "rank", *first_grid.axes, "g_score"
    )


def compute_top_cell_overlap(ranked: DataFrame, group_col: str) -> DataFrame:
    """Compute the pairwise overlap of the groups' top cells: ``shared_cells`` and ``jaccard``.

    ``ranked`` is the output of :func:`hot_cells` grouped by ``group_col``. Each pair appears once,
    with ``group_a`` sorting before ``group_b``. The join generates only the pairs it returns.
    """
    cell = struct(*(axis for axis in ("x", "y", "z") if axis in ranked.columns))
    cell_sets = measured(
        ranked.groupBy(group_col).agg(collect_list(cell).alias("cells"))
    )
    numbered = with_position(
        cell_sets.frame, [col(group_col)], "number", cell_sets.rows
    )
    groups_a = numbered.toDF("group_a", "cells_a", "number")
    groups_b = numbered.filter(col("number") > 1).select(
        col(group_col).alias("group_b"),
        col("cells").alias("cells_b"),
        explode(sequence(lit(1), col("number") - 1)).alias("number"),
    )
    num_shared = size(array_intersect("cells_a", "cells_b"))
    return lookup_join(groups_b, cell_sets.derive(groups_a), ["number"]).select(
        "group_a",
        "group_b",
        num_shared.alias("shared_cells"),
        (num_shared / (size("cells_a") + size("cells_b") - num_shared)).alias(
            "jaccard"
        ),
    )


def _with_g_score(
    sums: DataFrame, stats: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    score = gi_star_score(
        *map(col, ("neighbor_trips", "neighbors", "cells", "mean", "std"))
    )
    return with_grid_stats(sums, stats, by).select(
        *sums.columns, score.alias("g_score")
    )

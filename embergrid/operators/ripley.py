"""Estimate Ripley's K by counting point pairs within each radius without materializing them.

For each radius, points are snapped to the centers of bins small enough that no distance changes by
more than the tolerance. A bin's pair count is then its point count times the total count in a disc
of bins, so work after the first aggregation scales with the area, not the number of points.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, sqrt

from embergrid.grid import STUDY_PLANE, Grid
from embergrid.operators.cells import events_in_grid

# Each task processes a square block this many radii wide, plus a halo of one radius.
_RADII_PER_BLOCK = 32


def ripley_k(
    points: DataFrame,
    radius_multiples: Sequence[int],
    unit: float,
    grid: Grid = STUDY_PLANE,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return ``pickups``, ``k_estimate`` and ``excess`` for each ``radius``.

    Radii are multiples of ``unit`` degrees. The estimate lies between the exact K at radii that are
    smaller and larger by ``tolerance``, with no edge correction. A positive ``excess`` indicates
    clustering. The result is empty if the grid contains fewer than two points.
    """
    bins_per_radius = math.ceil(math.sqrt(2) / tolerance)
    block_size = _RADII_PER_BLOCK * bins_per_radius
    axes = {"i": "lon", "j": "lat"}

    def explode_nearby_blocks(axis: str) -> Column:
        return explode(
            sequence(
                *(
                    floor((col(axis) + offset) / block_size)
                    for offset in (-bins_per_radius, bins_per_radius)
                )
            )
        )

    def count_pairs(key: tuple, block: pa.Table) -> pa.Table:
        radius, block_col, block_row = (value.as_py() for value in key)
        i, j, counts = (block[name].to_numpy() for name in (*axes, "count"))
        in_block = (i // block_size == block_col) & (j // block_size == block_row)
        neighborhood_counts = _sum_within_radii(
            i - i.min(), j - j.min(), counts, bins_per_radius
        )[in_block]
        pair_count = math.fsum(counts[in_block] * (neighborhood_counts - 1.0))
        return pa.table(
            {
                "radius": [radius],
                "pickups": [counts[in_block].sum()],
                "pairs": [pair_count],
            }
        )

    totals = (
        events_in_grid(points, grid)
        .groupBy(
            *(
                floor(col(name) / (unit / bins_per_radius)).alias(axis)
                for axis, name in axes.items()
            )
        )
        .count()
        .withColumn("radius", explode(lit(sorted(set(radius_multiples)))))
        .groupBy(
            "radius", *(floor(col(axis) / col("radius")).alias(axis) for axis in axes)
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("column", explode_nearby_blocks("i"))
        .withColumn("row", explode_nearby_blocks("j"))
        .groupBy("radius", "column", "row")
        .applyInArrow(count_pairs, "radius long, pickups long, pairs double")
        .groupBy(col("radius").cast("int").alias("radius"))
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum(col("pairs").cast("decimal(38,0)")).cast("double").alias("pairs"),
        )
        .filter("pickups > 1")
    )
    area = grid.x.size * grid.y.size * grid.step**2
    estimate = area * col("pairs") / col("pickups") / (col("pickups") - 1)
    excess = sqrt(estimate / math.pi) - col("radius") * unit
    return totals.select(
        "radius", "pickups", estimate.alias("k_estimate"), excess.alias("excess")
    )


def _sum_within_radii(
    i: np.ndarray, j: np.ndarray, counts: np.ndarray, radius: int
) -> np.ndarray:
    """Sum the counts within ``radius`` bins of each bin.

    In (i, j) order each column of a disc is contiguous, so its sum is a difference of prefix sums.
    """
    stride = j.max() + radius + 1
    keys = i * stride + j
    order = np.argsort(keys)
    sorted_keys = keys[order]
    prefix_sums = np.concatenate([[0], np.cumsum(counts[order])])
    sums = np.zeros_like(counts)
    for offset in range(-radius, radius + 1):
        centers = sorted_keys + offset * stride
        half_height = math.isqrt(radius**2 - offset**2)
        sums += prefix_sums[sorted_keys.searchsorted(centers + half_height + 1)]
        sums -= prefix_sums[sorted_keys.searchsorted(centers - half_height)]
    return sums[np.argsort(order)]

"""Turns spatial joins into equi-joins on the tiles of a pyramid."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, least, lit, sequence

from embergrid.functions.binning import TOP_LEVEL, tile_index, tile_key, point_tile_key
from embergrid.functions.geometry import BOUNDS, Box
from embergrid.functions.numeric import power_of_two
from embergrid.operators.joins import fits_broadcast, many_to_many_join
from embergrid.sources.scratch import Measured, checkpoint

_TILE_ROW_BYTES = 64


def tile_range() -> Box:
    """Returns the inclusive tile index range that a row's rectangle intersects at its ``level``."""
    return Box(*(expr(tile_index(bound, "level")) for bound in BOUNDS))


def explode_tiles(df: DataFrame, tiles: Box) -> DataFrame:
    """Explodes each row over ``tiles`` at its ``level``, adding ``column``, ``row``, ``tile``."""
    return (
        df.withColumn("column", explode(sequence(tiles.xmin, tiles.xmax)))
        .withColumn("row", explode(sequence(tiles.ymin, tiles.ymax)))
        .withColumn("tile", expr(tile_key("level", "column", "row")))
    )


def explode_covering_tiles(rectangles: DataFrame) -> DataFrame:
    """Explodes each rectangle into its tiles at its ``level``. Rectangles must not be inverted."""
    return explode_tiles(rectangles, tile_range())


def is_inner_tile() -> Column:
    """Checks whether a row's tile is inside its rectangle, strictly between the corner tiles."""
    left, bottom, right, top = tile_range()
    column, row = col("column"), col("row")
    return (left < column) & (column < right) & (bottom < row) & (row < top)


def subdivide(df: DataFrame, levels: int) -> DataFrame:
    """Replaces each row's tile with the subtiles ``levels`` down that intersect its rectangle."""
    step = least("level", lit(levels))
    side = power_of_two(step)
    column = col("column")
    row = col("row")
    children = Box(
        column * side, row * side, (column + 1) * side - 1, (row + 1) * side - 1
    )
    with_child_bounds = df.withColumns(
        {
            "level": col("level") - step,
            **{f"{name}_child": bound for name, bound in zip(BOUNDS, children)},
        }
    )
    child_range = tile_range().intersection(Box.from_columns("_child"))
    return explode_tiles(with_child_bounds, child_range).select(*df.columns)


@dataclass(frozen=True)
class TiledFrame:
    """A narrow DataFrame with ``level`` and ``tile``, plus an upper bound on rows per level."""

    frame: DataFrame
    rows_by_level: dict[int, int]

    @classmethod
    def measure(cls, df: DataFrame) -> TiledFrame:
        """Checkpoints ``df`` and counts its rows per level."""
        checkpointed = checkpoint(df)
        return cls(checkpointed, dict(checkpointed.groupBy("level").count().collect()))

    @property
    def fits_broadcast(self) -> bool:
        return fits_broadcast(self.bounded(self.frame).bytes)

    def bounded(self, df: DataFrame) -> Measured:
        """Applies this frame's size estimate to ``df``, which must not have more or wider rows."""
        row_count = sum(self.rows_by_level.values())
        return Measured(df, row_count, row_count * _TILE_ROW_BYTES)

    def join_points(
        self, points: DataFrame, lon: str = "lon", lat: str = "lat"
    ) -> DataFrame:
        """Joins each point to the rows of its containing tile at each level."""

        def with_tile_keys(levels: Sequence[int]) -> DataFrame:
            keys = [expr(point_tile_key(lon, lat, level)) for level in levels]
            tile = keys[0] if len(keys) == 1 else explode(array(*keys))
            return points.withColumn("tile", tile)

        return self.join(with_tile_keys)

    def join(self, with_tile_keys: Callable[[Sequence[int]], DataFrame]) -> DataFrame:
        """Joins on ``tile`` with the DataFrame that ``with_tile_keys`` builds for a set of levels.

        The levels with the fewest rows are broadcast while their combined size fits, and the rest
        are joined separately. This avoids the skew of shuffling all points onto the few tiles of
        very large rectangles.
        """
        row_counts = self.rows_by_level or {TOP_LEVEL: 0}
        broadcast_levels = []
        shuffle_levels = []
        total_bytes = 0
        for level in sorted(row_counts, key=row_counts.get):
            total_bytes += row_counts[level] * _TILE_ROW_BYTES
            (
                broadcast_levels if fits_broadcast(total_bytes) else shuffle_levels
            ).append(level)

        joined_dfs = []
        for levels in filter(None, [broadcast_levels, shuffle_levels]):
            tiles = self.frame.filter(col("level").isin(levels))
            size_bytes = sum(row_counts[level] for level in levels) * _TILE_ROW_BYTES
            joined_dfs.append(
                many_to_many_join(with_tile_keys(levels), tiles, ["tile"], size_bytes)
            )
        return reduce(DataFrame.unionByName, joined_dfs)

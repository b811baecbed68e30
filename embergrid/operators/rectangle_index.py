"""Spatial range joins against any number of rectangles of any size.

Each rectangle is indexed by the tiles it intersects, at a level chosen for its size. A point looks
up its tile at every level in use, and the exact containment test runs only on those candidates.
No pair is missed, because tile indices are monotonic in the coordinate, and no pair is duplicated,
because each rectangle is indexed at exactly one level.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from embergrid.functions.binning import TOP_LEVEL, point_tile_key, unit_index
from embergrid.functions.geometry import BOUNDS, Box
from embergrid.operators.joins import lookup_join
from embergrid.operators.tiling import TiledFrame, explode_covering_tiles, is_inner_tile
from embergrid.sources.scratch import Measured, checkpoint, estimate_row_bytes

# With at most this many rectangles, all matches for a point fit in an array in a single row.
SMALL_INDEX_THRESHOLD = 2_000

# Up to this many of the smallest rectangles are merged into a coarser level to avoid an extra one.
_MAX_OUTLIER_RECTANGLES = 32
# Each level costs one lookup per point, so a size class reuses a finer level if it fits a budget of
# this many tiles per rectangle, plus the larger of EXTRA_TILE_BUDGET and the total rectangle count.
_TILES_PER_RECTANGLE = 8
EXTRA_TILE_BUDGET = 40_000

_NOT_INVERTED = "xmin <= xmax AND ymin <= ymax"
_WIDTH = f"({unit_index('xmax')} - {unit_index('xmin')})"
_HEIGHT = f"({unit_index('ymax')} - {unit_index('ymin')})"
_SIZE_BITS = f"length(bin(greatest({_WIDTH}, {_HEIGHT})))"


class _SizeClass(NamedTuple):
    """Totals, in index units, for the rectangles whose longer side has bit length ``bits``."""

    bits: int | None
    rectangles: int
    bytes: int
    area: float
    sides: float

    def most_tiles(self, level: int) -> int:
        return (
            int(self.area / 4**level + 2 * self.sides / 2**level) + 4 * self.rectangles
        )


class RectangleIndex:
    """Spatial index of rectangles, checkpointed and sized once for reuse across joins.

    Attributes:
        rectangles: All input rows, including inverted rectangles, each with a unique ``box_id``.
        count: Number of input rows.
        tiles: One row per covering tile of each non-inverted rectangle.
    """

    def __init__(self, rectangles: DataFrame):
        with_ids = rectangles.withColumn("box_id", monotonically_increasing_id())
        self.rectangles = checkpoint(with_ids)
        size_classes = _compute_size_classes(self.rectangles)
        self.count = sum(size_class.rectangles for size_class in size_classes)
        self._bytes = sum(size_class.bytes for size_class in size_classes)

        valid_classes = sorted(
            size_class for size_class in size_classes if size_class.bits is not None
        )
        level_by_bits = [TOP_LEVEL] * (TOP_LEVEL + 1)
        rows_by_level: dict[int, int] = {}
        for size_class, level in zip(valid_classes, _choose_levels(valid_classes)):
            level_by_bits[size_class.bits] = level
            rows_by_level[level] = rows_by_level.get(level, 0) + size_class.most_tiles(
                level
            )

        level = f"array({', '.join(map(str, level_by_bits))})[{_SIZE_BITS}] AS level"
        self._leveled = self.rectangles.filter(_NOT_INVERTED).selectExpr(
            "box_id", *BOUNDS, level
        )
        self.tiles = TiledFrame(explode_covering_tiles(self._leveled), rows_by_level)

    @property
    def is_small(self) -> bool:
        """Whether the index is small enough for :meth:`with_matches`."""
        return self.count <= SMALL_INDEX_THRESHOLD and self.tiles.fits_broadcast

    def bounded(self, frame: DataFrame) -> Measured:
        """Use the index size to bound a frame with at most one similar-sized row per rectangle."""
        return Measured(frame, self.count, self._bytes)

    def join(self, points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
        """Join points to their containing rectangles, returning point columns and ``box_id``."""
        is_inside = Box.from_columns().contains(col(lon), col(lat))
        conflicting_cols = [
            name for name in points.columns if name in self.tiles.frame.columns
        ]
        renamed = points.withColumnsRenamed(
            {name: f"_point_{name}" for name in conflicting_cols}
        )
        pairs = self.tiles.join_points(renamed, lon, lat).filter(is_inside)
        return pairs.select(*renamed.columns, "box_id").toDF(*points.columns, "box_id")

    def describe(self, frame: DataFrame, *columns: str | Column) -> DataFrame:
        """Replace ``box_id`` with rectangle columns. Call last to keep shuffled rows small."""
        lookup = self.bounded(self.rectangles.select("box_id", *columns))
        return lookup_join(frame, lookup, ["box_id"], "left").drop("box_id")

    def with_matches(self, points: DataFrame, label: str = "box_id") -> DataFrame:
        """Add ``matches``, an array of the numeric ``label`` of each rectangle containing a point.

        This avoids shuffling the points, but requires a small index.
        """
        if not self.is_small:
            raise ValueError(
                f"{self.count} rectangles are too many to list for each point"
            )
        labels = broadcast(self.rectangles.select("box_id", col(label).alias("label")))
        is_inner = is_inner_tile()
        candidates_agg = struct(
            collect_list(when(is_inner, col("label"))).alias("sure"),
            collect_list(when(~is_inner, struct("label", *BOUNDS))).alias("possible"),
        )
        tile_candidates = (
            self.tiles.frame.join(labels, "box_id").groupBy("tile").agg(candidates_agg)
        )

        def contains_point(box: Column) -> Column:
            return Box.from_struct(box).contains(col("lon"), col("lat"))

        joined, match_arrays = points, []
        for level in self.tiles.rows_by_level or [TOP_LEVEL]:
            level_col = f"_level_{level}"
            joined = joined.withColumn(
                "_tile", expr(point_tile_key("lon", "lat", level))
            )
            joined = joined.join(
                broadcast(tile_candidates.toDF("_tile", level_col)), "_tile", "left"
            )
            level_matches = concat(
                f"{level_col}.sure",
                F.filter(f"{level_col}.possible", contains_point)["label"],
            )
            match_arrays.append(coalesce(level_matches, array()))
        return joined.select(*points.columns, concat(*match_arrays).alias("matches"))

    def with_first_match(
        self, points: DataFrame, key: str, label: str = "box_id"
    ) -> DataFrame:
        """Add ``match_count`` and ``first_match``, the minimum ``label`` of containing rectangles.

        ``key`` must uniquely identify each point.
        """
        if self.is_small:
            return self.with_matches(points, label).select(
                *points.columns,
                size("matches").alias("match_count"),
                array_min("matches").alias("first_match"),
            )
        pairs = self.join(points.select(key, "lon", "lat"))
        match_stats = (
            self.describe(pairs, col(label).alias("label"))
            .groupBy(key)
            .agg(
                count("*").cast("int").alias("match_count"),
                F.min("label").alias("first_match"),
            )
        )
        return points.join(match_stats, key, "left").fillna(0, ["match_count"])

    def overlaps(self) -> DataFrame:
        """Return each unordered pair of rectangles that share at least one point, exactly once.

        The result has ``box_id``, ``other_id`` and the bounds of the intersection. The finer-level
        rectangle is joined on the tiles of the coarser level. To avoid duplicates, a pair is
        emitted only for the tile containing the lower-left corner of the intersection.
        """
        own_level = col("own_level")

        def build_probe_tiles(levels: Sequence[int]) -> DataFrame:
            probes = (
                self._leveled.withColumnRenamed("level", "own_level")
                .withColumn("level", explode(lit(list(levels))))
                .filter(col("level") >= own_level)
            )
            other_bounds = (col(name).alias(f"{name}_other") for name in BOUNDS)
            other_id = col("box_id").alias("other_id")
            return explode_covering_tiles(probes).select(
                "tile", own_level, other_id, *other_bounds
            )

        intersection = Box.from_columns().intersection(Box.from_columns("_other"))
        return (
            self.tiles.join(build_probe_tiles)
            .filter((own_level < col("level")) | (col("other_id") < col("box_id")))
            .withColumns(dict(zip(BOUNDS, intersection)))
            .filter(
                f"{_NOT_INVERTED} AND tile = {point_tile_key('xmin', 'ymin', 'level')}"
            )
            .select("box_id", "other_id", *BOUNDS)
        )


def _compute_size_classes(rectangles: DataFrame) -> list[_SizeClass]:
    """Return at most one size class per level, plus one with null ``bits`` for inverted bounds."""
    totals = rectangles.groupBy(expr(f"if({_NOT_INVERTED}, {_SIZE_BITS}, NULL)")).agg(
        count("*"),
        F.sum(estimate_row_bytes(rectangles)),
        expr(f"sum(double({_WIDTH} * {_HEIGHT}))"),
        expr(f"sum(double({_WIDTH} + {_HEIGHT}))"),
    )
    return [_SizeClass(*row) for row in totals.collect()]


def _choose_levels(size_classes: list[_SizeClass]) -> list[int]:
    """Choose a tile level for each size class. The input must be sorted by ascending size."""
    levels = []
    for level, members in _group_size_classes(size_classes):
        # Finer tiles mean fewer candidates per point, so refine while the group is within budget.
        while (
            level
            and sum(size_class.most_tiles(level - 1) for size_class in members)
            <= EXTRA_TILE_BUDGET
        ):
            level -= 1
        levels += [level] * len(members)
    return levels


def _group_size_classes(
    size_classes: list[_SizeClass],
) -> list[tuple[int, list[_SizeClass]]]:
    """Group adjacent size classes that can share a level, with the coarsest level suiting each."""
    total = sum(size_class.rectangles for size_class in size_classes)
    groups: list[tuple[int, list[_SizeClass]]] = []
    pending: list[_SizeClass] = []
    for size_class in size_classes:
        tile_budget = _TILES_PER_RECTANGLE * size_class.rectangles + max(
            EXTRA_TILE_BUDGET, total
        )
        if groups and size_class.most_tiles(groups[-1][0]) <= tile_budget:
            groups[-1][1].append(size_class)
            continue
        pending.append(size_class)
        if groups or sum(member.rectangles for member in pending) > min(
            _MAX_OUTLIER_RECTANGLES, total // 4
        ):
            groups.append((min(size_class.bits + 1, TOP_LEVEL), pending))
            pending = []
    return groups

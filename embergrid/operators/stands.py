"""Distance joins between pickups and taxi stands. Stands have ``stand_id``, ``lon`` and ``lat``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from embergrid.functions.binning import (
    TOP_LEVEL,
    UNITS_PER_DEGREE,
    tile_center,
    point_tile_key,
)
from embergrid.functions.geometry import pad_radius, squared_length, squared_radius
from embergrid.operators.joins import fits_broadcast, lookup_join
from embergrid.operators.tiling import TiledFrame, explode_covering_tiles, subdivide
from embergrid.sources.scratch import Measured, checkpoint, measured

# Tiles with more nearest-stand candidates than this are subdivided by _LEVELS_PER_SPLIT levels.
_CANDIDATES_PER_TILE = 4
_LEVELS_PER_SPLIT = 3
_STAND_COLUMNS = ["stand_id", "stand_lon", "stand_lat"]


def compute_stand_catchments(
    points: DataFrame, stands: DataFrame, radius: float
) -> DataFrame:
    """Returns each stand's ``pickups`` within ``radius`` degrees and their ``mean_distance``."""
    stand_tiles = _get_tiles_in_range(stands, radius, _level_for_tile_size(radius / 2))
    tiles = TiledFrame.measure(stand_tiles.select("level", "tile", *_STAND_COLUMNS))
    catchments = tiles.bounded(
        tiles.join_points(points.select("lon", "lat"))
        .withColumn("gap", _squared_distance_to("stand"))
        .filter(col("gap") <= squared_radius(radius))
        .groupBy(col("stand_lon").alias("lon"), col("stand_lat").alias("lat"))
        .agg(count("*").alias("pickups"), avg(sqrt("gap")).alias("mean_distance"))
    )
    all_stands = lookup_join(stands, catchments, ["lon", "lat"], "left").fillna(
        0, ["pickups"]
    )
    return all_stands.select("stand_id", "pickups", "mean_distance")


def find_nearest_stand(
    points: DataFrame, stands: DataFrame, radius: float, key: str
) -> DataFrame:
    """Returns ``key``, ``stand_id`` and ``distance`` for each point's nearest stand.

    Ties are broken by lowest id. ``stand_id`` and ``distance`` are null if no stand is within
    ``radius``. Each tile keeps only the stands that could be nearest to some position in it. There
    are rarely more than a few, so the points normally need no shuffle.
    """
    level = max(_level_for_tile_size(radius / 2), _LEVELS_PER_SPLIT)
    fine_level = level - _LEVELS_PER_SPLIT
    coarse = checkpoint(
        _prune_dominated_stands(_get_tiles_in_range(stands, radius, level), level)
    )
    dense_tiles = measured(
        coarse.groupBy("tile").count().filter(col("count") > _CANDIDATES_PER_TILE)
    )
    fine = subdivide(
        lookup_join(coarse, dense_tiles, ["tile"], "semi"), _LEVELS_PER_SPLIT
    )
    candidates = measured(
        lookup_join(coarse, dense_tiles, ["tile"], "anti")
        .unionByName(_prune_dominated_stands(fine, fine_level))
        .select("tile", *_STAND_COLUMNS)
    )

    tiled_points = points.select(
        key, "lon", "lat", expr(point_tile_key("lon", "lat", level)).alias("tile")
    )
    tile = expr(f"if(count IS NULL, tile, {point_tile_key('lon', 'lat', fine_level)})")
    tiled_points = lookup_join(tiled_points, dense_tiles, ["tile"], "left").withColumn(
        "tile", tile
    )
    pairs = lookup_join(tiled_points, candidates, ["tile"], "left")
    pairs = pairs.withColumn("gap", _squared_distance_to("stand"))
    within_radius = col("gap") <= squared_radius(radius)
    return _select_nearest_candidates(pairs, candidates, key).select(
        key,
        when(within_radius, col("stand_id")).alias("stand_id"),
        when(within_radius, sqrt("gap")).alias("distance"),
    )


def _select_nearest_candidates(
    pairs: DataFrame, candidates: Measured, key: str
) -> DataFrame:
    """Keeps the nearest candidate stand for each point, breaking ties by lowest id."""
    if not fits_broadcast(candidates.bytes):
        nearest = F.min(struct("gap", "stand_id")).alias("best")
        return pairs.groupBy(key).agg(nearest).select(key, "best.*")
    others = broadcast(
        candidates.frame.toDF("rival_tile", "rival_id", "rival_lon", "rival_lat")
    )
    dist_sq = col("gap")
    other_dist_sq = _squared_distance_to("rival")
    other_has_lower_id = col("rival_id") < col("stand_id")
    is_dominated = when(other_has_lower_id, other_dist_sq <= dist_sq).otherwise(
        other_dist_sq < dist_sq
    )
    return pairs.join(others, (col("tile") == col("rival_tile")) & is_dominated, "anti")


def _squared_distance_to(prefix: str) -> Column:
    return squared_length(
        col("lon") - col(f"{prefix}_lon"), col("lat") - col(f"{prefix}_lat")
    )


def _level_for_tile_size(tile_size: float) -> int:
    """Returns the level whose tile width is closest to ``tile_size`` degrees."""
    return min(round(math.log2(max(tile_size * UNITS_PER_DEGREE, 1))), TOP_LEVEL)


def _get_tiles_in_range(stands: DataFrame, radius: float, level: int) -> DataFrame:
    """Returns the tiles around each stand, deduplicating co-located stands to the lowest id."""
    lon = col("stand_lon")
    lat = col("stand_lat")
    margin = pad_radius(radius)
    positions = stands.groupBy(
        col("lon").alias("stand_lon"), col("lat").alias("stand_lat")
    )
    bounding_boxes = positions.agg(F.min("stand_id").alias("stand_id")).withColumns(
        {
            "xmin": lon - margin,
            "ymin": lat - margin,
            "xmax": lon + margin,
            "ymax": lat + margin,
            "level": lit(level),
        }
    )
    return explode_covering_tiles(bounding_boxes)


def _prune_dominated_stands(tiles: DataFrame, level: int) -> DataFrame:
    """Drops a stand from a tile if another one is closer to every position in that tile."""
    half_side = pad_radius(2**level / UNITS_PER_DEGREE / 2)
    last_index = 2 ** (TOP_LEVEL - level) - 1
    offsets = [
        expr(f"abs({tile_center(index, level)} - {position})")
        for index, position in (("column", "stand_lon"), ("row", "stand_lat"))
    ]
    min_dist_sq = squared_length(
        *(greatest(offset - half_side, lit(0)) for offset in offsets)
    )
    max_dist_sq = squared_length(*(offset + half_side for offset in offsets))
    # The outermost tiles extend to infinity, so their distances have no upper bound.
    is_bounded = col("column").between(1, last_index - 1) & col("row").between(
        1, last_index - 1
    )
    upper_bounds = measured(
        tiles.groupBy("tile").agg(F.min(max_dist_sq).alias("sure_within"))
    )
    candidates = lookup_join(tiles, upper_bounds, ["tile"]).filter(
        ~is_bounded | (min_dist_sq <= col("sure_within"))
    )
    return candidates.drop("sure_within")

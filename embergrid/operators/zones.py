"""Hot zone analysis: pickup counts per rectangle.

Zones are keyed by rectangle text, so the same coordinates formatted differently are distinct
zones. A pickup counts in every zone that contains it, boundary included. ``pickups`` counts it once
per zone; ``hotness`` counts it once per *occurrence* of the zone in the input, so a zone listed
twice has twice the hotness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from embergrid.functions.geometry import BOUNDS, Box
from embergrid.functions.numeric import exact_product, is_finite
from embergrid.functions.statistics import gi_star_score
from embergrid.grid import STUDY_PLANE, Grid
from embergrid.operators.cells import events_in_grid
from embergrid.operators.joins import lookup_join
from embergrid.operators.ordering import with_position
from embergrid.operators.range_count import count_points
from embergrid.operators.rectangle_index import RectangleIndex
from embergrid.sources.scratch import measured


def index_zones(zones: DataFrame) -> RectangleIndex:
    """Indexes parsed zones, deduplicated by text, with the occurrence count in ``listed``."""
    return RectangleIndex(
        zones.groupBy("rectangle", *BOUNDS).agg(count("*").alias("listed"))
    )


def hotness() -> Column:
    """Returns ``pickups * listed`` as the ``hotness`` column."""
    return (col("pickups") * col("listed")).alias("hotness")


def filter_points_in_rectangle(points: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """The points inside ``xmin, ymin, xmax, ymax`` or on its border."""
    return points.filter(Box.from_numbers(bounds).contains(col("lon"), col("lat")))


def zone_join(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Joins each row of parsed ``zones`` to the points it contains, keeping the columns of both."""
    index = RectangleIndex(zones)
    return index.describe(index.join(points), *zones.columns)


def zone_counts(
    points: DataFrame, zones: RectangleIndex, include_empty: bool = False
) -> DataFrame:
    """Returns ``rectangle`` and ``hotness`` per zone, omitting empty zones by default."""
    counts = count_points(points, zones).select("rectangle", hotness())
    return counts if include_empty else counts.filter(col("hotness") > 0)


def sort_zones(counts: DataFrame) -> DataFrame:
    """Sorts by rectangle *text* in code point order: ``-73.78,...`` precedes ``-74.18,...``."""
    return counts.orderBy("rectangle")


def hot_zones(
    points: DataFrame, zones: RectangleIndex, include_empty: bool = False
) -> DataFrame:
    """Returns :func:`zone_counts` sorted by rectangle text, with a 1-based ``line_no``."""
    counts = zone_counts(points, zones, include_empty)
    numbered = with_position(counts, [col("rectangle")], "line_no", zones.count)
    return sort_zones(numbered.select("line_no", "rectangle", "hotness"))


def rank_zones_by_density(points: DataFrame, zones: RectangleIndex) -> DataFrame:
    """Ranks zones with a positive, finite area by pickups per square degree."""
    box = Box.from_columns()
    densities = (
        count_points(points, zones)
        .filter(box.has_area & (box.area > 0) & is_finite(box.area))
        .select("rectangle", "pickups", box.area.alias("area"))
        .withColumn("density", col("pickups") / col("area"))
    )
    ranked = with_position(
        densities, [desc("density"), col("rectangle")], "rank", zones.count
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def assign_smallest_zone(points: DataFrame, zones: DataFrame, key: str) -> DataFrame:
    """Adds each point's smallest containing ``rectangle`` by area, and its ``zone_count``.

    Ties are broken by rectangle text. ``zones`` are parsed zones and ``key`` is a unique point key.
    """
    distinct_zones = measured(zones.select("rectangle", *BOUNDS).distinct())
    sort_keys = [Box.from_columns().area, col("rectangle")]
    index = RectangleIndex(
        with_position(distinct_zones.frame, sort_keys, "size_rank", distinct_zones.rows)
    )
    zone_lookup = index.rectangles.select(
        col("size_rank").alias("first_match"), "rectangle"
    )
    matched = index.with_first_match(points, key, "size_rank")
    enriched = lookup_join(
        matched, distinct_zones.derive(zone_lookup), ["first_match"], "left"
    )
    return enriched.select(
        *points.columns, "rectangle", col("match_count").alias("zone_count")
    )


def find_uncovered_cells(
    points: DataFrame, zones: RectangleIndex, key: str, grid: Grid = STUDY_PLANE
) -> DataFrame:
    """Returns the grid cells with points outside all zones, with those points' count and share."""
    return (
        zones.with_first_match(events_in_grid(points, grid), key)
        .groupBy(*grid.axes)
        .agg(
            count("*").alias("pickups"), expr("count_if(match_count = 0) AS uncovered")
        )
        .filter(col("uncovered") > 0)
        .withColumn("uncovered_share", col("uncovered") / col("pickups"))
    )


def find_zone_overlaps(points: DataFrame, zones: RectangleIndex) -> DataFrame:
    """Returns the zone pairs that touch or overlap, with their shared area and pickup count.

    The intersection of two rectangles is also a rectangle, so shared points are counted directly
    in it. This avoids a self-join of the zones that contain each point.
    """
    intersection = Box.from_columns()
    overlap_index = RectangleIndex(
        zones.overlaps().withColumnRenamed("box_id", "first_id")
    )
    pairs = count_points(points, overlap_index).drop("box_id")
    for id_col, output_col in (("first_id", "first"), ("other_id", "other")):
        rectangle = col("rectangle").alias(output_col)
        pairs = zones.describe(pairs.withColumnRenamed(id_col, "box_id"), rectangle)
    return pairs.select(
        least("first", "other").alias("rectangle_a"),
        greatest("first", "other").alias("rectangle_b"),
        when(intersection.has_area, intersection.area)
        .otherwise(0.0)
        .alias("overlap_area"),
        col("pickups").alias("shared_pickups"),
    )


def zone_gi_star(points: DataFrame, zones: RectangleIndex) -> DataFrame:
    """Computes Gi* per zone, over a neighbourhood of the zone itself and those it intersects."""
    valid_zones = count_points(points, zones).filter(~Box.from_columns().is_inverted)
    counts = measured(valid_zones.select("box_id", "rectangle", "pickups"))

    def make_edge(zone_col: str, neighbor_col: str) -> Column:
        return struct(col(zone_col).alias("zone_id"), col(neighbor_col).alias("box_id"))

    edges = inline(
        array(make_edge("box_id", "other_id"), make_edge("other_id", "box_id"))
    )
    neighbor_counts = lookup_join(zones.overlaps().select(edges), counts, ["box_id"])
    sums = (
        counts.frame.select("box_id", "pickups")
        .union(neighbor_counts.select("zone_id", "pickups"))
        .groupBy("box_id")
        .agg(F.sum("pickups").alias("neighbor_pickups"), count("*").alias("neighbors"))
    )

    # Use exact arithmetic until the last step so equal counts give a standard deviation of 0.
    n, pickups = lit(counts.rows), col("pickups")
    total = F.sum(pickups)
    scaled_variance = F.sum(exact_product(pickups, pickups)) * n - exact_product(
        total, total
    )
    mean = counts.frame.agg(try_divide(total, n)).scalar()
    std = counts.frame.agg(try_divide(sqrt(scaled_variance), n)).scalar()
    score = gi_star_score(col("neighbor_pickups"), col("neighbors"), n, mean, std)
    return lookup_join(sums, counts, ["box_id"]).select(
        "rectangle", "pickups", "neighbor_pickups", "neighbors", score.alias("g_score")
    )

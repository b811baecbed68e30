"""Approximate aggregations with known error, for when exact results are too expensive."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    rint,
    spark_partition_id,
    split,
    when,
)

from embergrid.functions.geometry import BOUNDS, Box
from embergrid.operators.range_count import count_per_row
from embergrid.operators.rectangle_index import RectangleIndex

# A frequent-items sketch with n counters overestimates by less than 3.5 / n of all rows.
_COUNTERS_PER_POSITION = 12
# Per-partition sketches are first merged in this many groups, so no single task reads them all.
_MERGE_GROUPS = 512


def approx_rectangle_counts(
    points: DataFrame, rectangles: DataFrame, tolerance: float
) -> DataFrame:
    """Return the non-inverted rectangles with an approximate point count, ``pickups_estimate``.

    Only points within ``tolerance`` degrees of an edge can be misclassified. Points and edges are
    snapped to a lattice and duplicates merged, so the join size depends on the area covered rather
    than the data volume.
    """
    spacing = 2.0 ** math.floor(math.log2(1.99 * tolerance))

    def snap(value: Column, round_fn: Callable[[Column], Column]) -> Column:
        # Division by a power of two is exact, and larger doubles are already on the lattice.
        rounded = round_fn(value / spacing) * spacing
        return when(F.abs(value) < spacing * 2.0**52, rounded).otherwise(value)

    grouped_points = points.groupBy(
        *(snap(col(name), rint).alias(name) for name in ("lon", "lat"))
    )
    box = Box.from_columns()
    inner_bounds = map(snap, box, (ceil, ceil, floor, floor))
    snapped = rectangles.filter(~box.is_inverted).withColumns(
        dict(zip(BOUNDS, inner_bounds))
    )
    counts = count_per_row(grouped_points.count(), snapped, col("count"))
    return counts.drop(*BOUNDS).withColumnRenamed("pickups", "pickups_estimate")


def find_frequent_points(points: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return all positions holding at least ``1 / one_in`` of the points, with ``pickups_estimate``.

    A single scan builds fixed-size frequent-items sketches, and only the sketches are shuffled.
    Counts are never underestimated, and are overestimated by less than a third of the threshold,
    so positions just below the threshold may also be returned.
    """
    num_counters = _COUNTERS_PER_POSITION * one_in
    # Adding zero normalises -0.0 to 0.0, and doubles round-trip through strings losslessly.
    position = concat_ws(" ", col("lon") + 0.0, col("lat") + 0.0).alias("position")
    coordinates = split("item", " ").cast("array<double>")
    return (
        points.select(position, (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            count("*").alias("points"),
            expr(f"approx_top_k_accumulate(position, {num_counters})").alias("sketch"),
        )
        .groupBy(lit(True))
        .agg(
            F.sum("points").alias("points"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select("points", inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})")))
        .filter(col("count") * one_in >= col("points"))
        .select(coordinates[0], coordinates[1], "count")
        .toDF("lon", "lat", "pickups_estimate")
    )


def approx_distinct_per_zone(
    events: DataFrame, zones: RectangleIndex, column: str, precision_bits: int = 13
) -> DataFrame:
    """Return the approximate distinct count of ``column`` per zone and ``period`` as ``estimate``.

    A period is either a date or ``all``, which merges the daily HyperLogLog sketches. The relative
    standard error is about ``1 / sqrt(2 ** precision_bits)``.
    """
    dated_events = events.filter(col(column).isNotNull()).select(
        "lon", "lat", column, col("ts").cast("date").alias("day")
    )
    estimates = (
        zones.join(dated_events)
        .groupBy("box_id", "day")
        .agg(hll_sketch_agg(column, precision_bits).alias("sketch"))
        .withColumn("period", explode(array(col("day").cast("string"), lit("all"))))
        .groupBy("box_id", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))
    )
    return zones.describe(estimates, "rectangle").select(
        "rectangle", "period", "estimate"
    )


def approx_quantiles_per_zone(
    points: DataFrame,
    zones: RectangleIndex,
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``trips`` and the named approximate quantiles of ``column`` for each zone.

    Each quantile is a value observed in the zone, and its rank is off by at most ``rank_error``
    times the zone's trip count.
    """
    percentiles = percentile_approx(
        column, list(quantiles.values()), round(1 / rank_error)
    )
    summaries = (
        zones.join(points.select("lon", "lat", column))
        .groupBy("box_id")
        .agg(count("*").alias("trips"), percentiles.alias("values"))
    )
    quantile_cols = (col("values")[i].alias(name) for i, name in enumerate(quantiles))
    return zones.describe(summaries, "rectangle").select(
        "rectangle", "trips", *quantile_cols
    )

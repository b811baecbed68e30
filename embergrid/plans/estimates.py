"""Fast approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import estimates
from embergrid.operators.getis_ord import hot_cells
from embergrid.operators.parsing import parse_number
from embergrid.plans import inputs
from embergrid.plans.inputs import pickup_events, pickup_points, zone_index
from embergrid.sources.tables import read_table
from embergrid.streaming.feed import to_feed_events


def approx_hot_geofences(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0002
) -> DataFrame:
    """Estimate pickup counts per geofence, with a default boundary tolerance of about 20 m."""
    geofences_df = inputs.rectangles(spark, data_dir, "geofences").drop("rectangle")
    return estimates.approx_rectangle_counts(
        pickup_points(spark, data_dir), geofences_df, tolerance
    )


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cells by Gi* score, using the exact scores as the estimates.

    Sampling would not avoid the main cost, a single scan of two columns, and the cube is small.
    """
    ranked_df = hot_cells(pickup_events(spark, data_dir))
    return ranked_df.select(
        "rank", "x", "y", "z", ranked_df["g_score"].alias("g_estimate")
    )


def approx_frequent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates with at least 0.1% of all pickups, which can cause spurious hot spots."""
    return estimates.find_frequent_points(pickup_points(spark, data_dir))


def approx_zone_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cab count for each zone, per day and over the whole feed."""
    events_df = to_feed_events(read_table(spark, data_dir, "pickup_feed"))
    counts_df = estimates.approx_distinct_per_zone(
        events_df, zone_index(spark, data_dir), "cab_id"
    )
    return counts_df.withColumnRenamed("estimate", "cabs_estimate")


def approx_zone_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive fares for each pickup zone."""
    fares_df = parse_number(pickup_points(spark, data_dir), "fare", "amount", "drop")
    paid_df = fares_df.filter("amount > 0")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return estimates.approx_quantiles_per_zone(
        paid_df, zone_index(spark, data_dir), "amount", quantiles
    )

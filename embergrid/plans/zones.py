"""Analyses of zones, geofences and taxi stand catchments."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.geometry import BOUNDS
from embergrid.operators import siting, stands, zone_activity, zones
from embergrid.operators.near_copies import group_near_duplicates
from embergrid.operators.parsing import (
    clean_points,
    parse_points,
    parse_times,
    parse_zones,
)
from embergrid.operators.range_count import count_per_row
from embergrid.plans import inputs
from embergrid.plans.inputs import (
    STUDY_PERIOD,
    pickup_events,
    pickup_points,
    zone_index,
)
from embergrid.sources.tables import read_table


def zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each row of the zone file to the pickups it contains."""
    points = clean_points(pickup_points(spark, data_dir)).select(
        "trip_id", "point", "lon", "lat"
    )
    joined = zones.zone_join(points, inputs.rectangles(spark, data_dir, "zones"))
    return joined.select("rectangle", "trip_id", "point")


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotness of each zone with at least one pickup."""
    return zones.zone_counts(
        pickup_points(spark, data_dir), zone_index(spark, data_dir)
    )


def sort_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones with at least one pickup, numbered and sorted by rectangle string."""
    return zones.hot_zones(pickup_points(spark, data_dir), zone_index(spark, data_dir))


def hot_zones_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotness of all zones, including empty ones, sorted by rectangle string."""
    points = pickup_points(spark, data_dir)
    return zones.hot_zones(points, zone_index(spark, data_dir), include_empty=True)


def zone_density_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by pickups per unit area to normalize for zone size."""
    return zones.rank_zones_by_density(
        pickup_points(spark, data_dir), zone_index(spark, data_dir)
    )


def smallest_zone_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to its smallest containing zone to avoid double counting."""
    points = pickup_points(spark, data_dir).select("trip_id", "lon", "lat")
    assigned = zones.assign_smallest_zone(
        points, inputs.rectangles(spark, data_dir, "zones"), "trip_id"
    )
    return assigned.select("trip_id", "rectangle", "zone_count")


def uncovered_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps: cells with pickups that fall outside every zone."""
    points = pickup_points(spark, data_dir).select("trip_id", "lon", "lat")
    return zones.find_uncovered_cells(points, zone_index(spark, data_dir), "trip_id")


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of overlapping zones with its shared pickup count."""
    return zones.find_zone_overlaps(
        pickup_points(spark, data_dir), zone_index(spark, data_dir)
    )


def zone_gi_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's Getis-Ord Gi* score, with touching or overlapping zones as neighbors."""
    return zones.zone_gi_star(
        pickup_points(spark, data_dir), zone_index(spark, data_dir)
    )


def best_zone_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten zones to maximize pickup coverage."""
    return siting.select_max_coverage_zones(
        pickup_points(spark, data_dir), zone_index(spark, data_dir)
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the origin-destination matrix with mean travel times."""
    dropoff_columns = ("dropoff_lon", "dropoff_lat")
    trips = (
        pickup_points(spark, data_dir)
        .transform(parse_points, "dropoff_point", "drop", dropoff_columns)
        .transform(parse_times, "pickup_time", "null")
        .transform(parse_times, "dropoff_time", "null", "dropoff_ts")
    )
    return zone_activity.compute_zone_flows(trips, zone_index(spark, data_dir))


def zone_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's pickups and dropoffs by weekday and hour."""
    pickups = pickup_events(spark, data_dir)
    dropoffs = inputs.dropoff_events(spark, data_dir)
    return zone_activity.compute_weekly_profile(
        pickups, dropoffs, zone_index(spark, data_dir)
    )


def top_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five zones by hotness for each day."""
    events = pickup_events(spark, data_dir)
    return zone_activity.get_top_zones_per_day(events, zone_index(spark, data_dir))


def zone_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each zone's hotness."""
    return zone_activity.compute_month_over_month(
        pickup_events(spark, data_dir), zone_index(spark, data_dir)
    )


def zone_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the most pickups for each zone."""
    return zone_activity.find_peak_window(
        pickup_events(spark, data_dir), zone_index(spark, data_dir)
    )


def zone_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a zone's pickup count was far from its median for that weekday."""
    events = pickup_events(spark, data_dir)
    return zone_activity.detect_daily_anomalies(
        events, zone_index(spark, data_dir), STUDY_PERIOD
    )


def hot_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per geofence. Malformed geofences get a null count."""
    geofences = parse_zones(read_table(spark, data_dir, "geofences"), on_error="null")
    counts = count_per_row(
        pickup_points(spark, data_dir), geofences.select("fence_id", *BOUNDS)
    )
    return counts.select("fence_id", "pickups")


def geofence_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate geofences."""
    return group_near_duplicates(
        inputs.rectangles(spark, data_dir, "geofences"), "fence_id"
    )


def stand_catchments(
    spark: SparkSession, data_dir: str, radius: float = 0.005
) -> DataFrame:
    """Count the pickups within ``radius`` of each taxi stand."""
    points = pickup_points(spark, data_dir)
    return stands.compute_stand_catchments(
        points, inputs.stands(spark, data_dir), radius
    )


def nearest_stand(spark: SparkSession, data_dir: str, reach: float = 0.02) -> DataFrame:
    """Find each pickup's nearest taxi stand, up to a maximum distance of ``reach``."""
    points = pickup_points(spark, data_dir)
    return stands.find_nearest_stand(
        points, inputs.stands(spark, data_dir), reach, "trip_id"
    )

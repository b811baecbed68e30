"""Row-level parsing, binning and filtering, and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from embergrid.grid import DAY_OF_MONTH, DAY_OF_YEAR, STUDY_GRID
from embergrid.operators import cells, parsing, quality, zones
from embergrid.plans import inputs
from embergrid.sources.tables import read_table

STATION_DISTRICT = (-74.10, 40.68, -74.07, 40.71)


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the parentheses from each trip's pickup point."""
    return parsing.clean_points(inputs.trips(spark, data_dir)).select(
        "trip_id", "point"
    )


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trip's pickup coordinates, returning null for malformed values."""
    parsed_df = parsing.parse_points(inputs.trips(spark, data_dir), on_error="null")
    return parsed_df.select("trip_id", "lon", "lat")


def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trip's pickup timestamp, returning null for malformed values."""
    parsed_df = parsing.parse_times(inputs.trips(spark, data_dir), on_error="null")
    return parsed_df.select("trip_id", col("ts").alias("pickup_ts"))


def parse_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bounds of each zone record, returning null for malformed values."""
    return parsing.parse_zones(read_table(spark, data_dir, "zones"), on_error="null")


def bin_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each pickup into a spatial grid cell ``(x, y)``."""
    return cells.bin_space(inputs.pickup_points(spark, data_dir)).select(
        "trip_id", "x", "y"
    )


def bin_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each pickup by day of month, so all months share the same 31 time steps."""
    parsed_df = parsing.parse_times(inputs.trips(spark, data_dir), on_error="drop")
    return cells.bin_time(parsed_df, DAY_OF_MONTH).select("trip_id", "z")


def bin_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each pickup by day of year, so all years share the same time steps."""
    parsed_df = parsing.parse_times(inputs.trips(spark, data_dir), on_error="drop")
    return cells.bin_time(parsed_df, DAY_OF_YEAR).select("trip_id", "z")


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip a cell on both time axes and flag whether it is in the study grid."""
    events_df = parsing.parse_events(inputs.trips(spark, data_dir), on_error="null")
    in_grid = coalesce(STUDY_GRID.contains(), lit(False)).alias("in_grid")
    binned_df = cells.bin_time(
        cells.assign_cells(events_df), DAY_OF_YEAR, into="day_of_year"
    )
    return binned_df.select("trip_id", "x", "y", "z", "day_of_year", in_grid)


def clip_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips inside the study grid with their cell indices."""
    in_grid_df = cells.events_in_grid(inputs.pickup_events(spark, data_dir))
    return in_grid_df.select("trip_id", "x", "y", "z")


def points_in_rectangle(
    spark: SparkSession, data_dir: str, bounds: tuple[float, ...] = STATION_DISTRICT
) -> DataFrame:
    """Return the pickups inside the bounding box ``bounds``."""
    in_bounds_df = zones.filter_points_in_rectangle(
        inputs.pickup_points(spark, data_dir), bounds
    )
    return parsing.clean_points(in_bounds_df).select("trip_id", "point", "lon", "lat")


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, malformed, out-of-grid, duplicate and wrong-month trips per source file."""
    return quality.summarize_trip_quality(inputs.trips(spark, data_dir))


def validate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct rectangle string, separately for zones and geofences."""
    zones_df, geofences_df = (
        read_table(spark, data_dir, table).select(
            lit(table).alias("source"), "rectangle"
        )
        for table in ("zones", "geofences")
    )
    return quality.validate_rectangles(zones_df.union(geofences_df), by=["source"])

"""Load the tables in a data directory as typed DataFrames, dropping malformed rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from embergrid.grid import STUDY_AREA, STUDY_GRID, STUDY_PLANE, Grid, Period
from embergrid.operators.cells import cell_counts
from embergrid.operators.parsing import parse_events, parse_points, parse_zones
from embergrid.operators.rectangle_index import RectangleIndex
from embergrid.operators.zones import index_zones
from embergrid.sources.tables import read_table

STUDY_PERIOD = Period(date(2011, 10, 1), date(2012, 3, 31))
# One time step per calendar day of the study period.
DAILY_GRID = STUDY_PLANE.with_time(STUDY_PERIOD.daily)
# Spatial grid with a cell size of about 100 m.
STREET_PLANE = Grid.over(STUDY_AREA, 0.001)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trips as raw, unparsed records."""
    return read_table(spark, data_dir, "trips")


def pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with a valid pickup point, without validating timestamps."""
    return parse_points(trips(spark, data_dir), on_error="drop")


def pickup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with a valid pickup point and timestamp."""
    return parse_events(trips(spark, data_dir), on_error="drop")


def dropoff_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with a valid dropoff point and timestamp, used as the event location and time."""
    return parse_events(trips(spark, data_dir), "dropoff_point", "dropoff_time", "drop")


def pickup_cube(
    spark: SparkSession, data_dir: str, grid: Grid = STUDY_GRID
) -> DataFrame:
    """Count pickups per occupied cell. Timestamps are required only if the grid has a time axis."""
    load_pickups = pickup_events if grid.time else pickup_points
    return cell_counts(load_pickups(spark, data_dir), grid)


def rectangles(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the ``zones`` or ``geofences`` table with parsed bounds."""
    return parse_zones(read_table(spark, data_dir, table), on_error="drop")


def zone_index(spark: SparkSession, data_dir: str) -> RectangleIndex:
    """Build a spatial index of the distinct zones."""
    return index_zones(rectangles(spark, data_dir, "zones"))


def stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load taxi stands with parsed coordinates."""
    return parse_points(read_table(spark, data_dir, "stands"), "stand_point", "drop")

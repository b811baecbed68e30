"""Fleet plans based on origin-destination flows: rebalancing, ride pooling and districts."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.grid import STUDY_PLANE
from embergrid.models.districts import detect_flow_districts
from embergrid.operators.cells import events_in_grid
from embergrid.operators.parsing import parse_points, parse_times
from embergrid.operators.pooling import match_shared_rides
from embergrid.operators.rebalancing import compute_rebalancing_moves
from embergrid.plans import inputs


def empty_cab_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rebalancing moves for empty cabs that minimize the total distance driven."""
    return compute_rebalancing_moves(
        parse_times(_load_rides(spark, data_dir), on_error="drop")
    )


def shared_ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair trips for ride pooling by pickup time, pickup location and dropoff location."""
    return match_shared_rides(
        parse_times(_load_rides(spark, data_dir), on_error="drop"), "trip_id"
    )


def trip_flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of cells with far more trips between them than expected by chance."""
    return detect_flow_districts(_load_rides(spark, data_dir))


def _load_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips that start and end in the study area, prefixing dropoff columns with ``to_``."""
    dropoffs_df = parse_points(inputs.trips(spark, data_dir), "dropoff_point", "drop")
    rename_map = {name: f"to_{name}" for name in ("lon", "lat", "x", "y")}
    in_grid_df = events_in_grid(dropoffs_df, STUDY_PLANE).withColumnsRenamed(rename_map)
    return events_in_grid(parse_points(in_grid_df, on_error="drop"), STUDY_PLANE)

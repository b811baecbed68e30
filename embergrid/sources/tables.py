"""Schemas and I/O helpers for the Parquet tables in a taxi dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators.joins import lookup_join
from embergrid.sources.scratch import measured, create_local_dataframe
from embergrid.sources.text_files import TRIP_SCHEMA

FEED_SCHEMA = (
    "message_id bigint, cab_id bigint, pickup_ts timestamp_ntz, lon double, lat double, "
    "received_at timestamp_ntz"
)

SCHEMAS = {
    "trips": f"trip_id bigint, source_file string, {TRIP_SCHEMA}",
    "trip_lines": "file_name string, line string",
    "zones": "rectangle string",
    "geofences": "fence_id bigint, rectangle string",
    "stands": "stand_id bigint, stand_point string",
    "pickup_feed": FEED_SCHEMA,
    "trip_fixes": (
        "fix_id bigint, trip_id bigint, issued_at timestamp_ntz, action string, "
        "pickup_time string, pickup_point string"
    ),
    "run_tasks": "task_id bigint, run_id bigint, task_name string, params array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def list_source_files(trips: DataFrame) -> list[str]:
    """Return the distinct source file names in ``trips``, sorted by code point."""
    return sorted(
        row.source_file for row in trips.select("source_file").distinct().collect()
    )


def filter_by_source_files(trips: DataFrame, file_names: list[str]) -> DataFrame:
    """Return the trips whose ``source_file`` is in ``file_names``."""
    source_files = create_local_dataframe(
        trips.sparkSession, [(name,) for name in file_names], "source_file string"
    )
    return lookup_join(trips, measured(source_files), ["source_file"], "left_semi")


def overwrite_table(frame: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite all partitions of a Parquet table, regardless of the session's overwrite mode."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)

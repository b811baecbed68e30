"""Parse raw trip lines into typed pickups partitioned by month, quarantining invalid lines.

Both outputs are partitions of one table, ``part=pickups`` and ``part=quarantine``, so the lines
are read and parsed once, with no shuffle, and a rerun overwrites both in a single commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc, when

from embergrid.operators.parsing import parse_events
from embergrid.operators.quality import event_status
from embergrid.sources.tables import overwrite_table
from embergrid.sources.text_files import split_trip_lines

_SCHEMA = (
    "file_name string, pickup_ts timestamp_ntz, lon double, lat double, line string, "
    "reason string, part string, month date"
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines, adding ``lon``, ``lat``, ``ts`` and a validation ``status``."""
    parsed_df = parse_events(split_trip_lines(lines), on_error="null")
    return parsed_df.select(
        *lines.columns, "lon", "lat", "ts", event_status().alias("status")
    )


def ingest_lines(lines: DataFrame, output: str) -> None:
    """Overwrite ``output`` with valid pickups and quarantined lines.

    ``lines`` must have ``file_name`` and ``line`` columns.
    """
    is_valid = col("status") == "ok"
    output_df = validate_lines(lines).select(
        "file_name",
        col("ts").alias("pickup_ts"),
        "lon",
        "lat",
        when(~is_valid, col("line")).alias("line"),
        when(~is_valid, col("status")).alias("reason"),
        when(is_valid, "pickups").otherwise("quarantine").alias("part"),
        when(is_valid, trunc(col("ts").cast("date"), "month")).alias("month"),
    )
    overwrite_table(output_df, output, ["part", "month"])


def read_pickups(spark: SparkSession, output: str) -> DataFrame:
    """Read valid pickups. Filter on ``month`` (first day of pickup month) to prune partitions."""
    return _part(spark, output, "pickups").select(
        "file_name", "pickup_ts", "lon", "lat", "month"
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read quarantined lines with their ``reason`` and any successfully parsed fields."""
    return _part(spark, output, "quarantine").drop("part", "month")


def _part(spark: SparkSession, output: str, partition: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(output).filter(col("part") == partition)

"""Pickups partitioned by location and time to minimize the data scanned by range queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, shiftleft, trunc

from embergrid.functions.binning import unit_index
from embergrid.functions.geometry import Box
from embergrid.functions.numeric import clamp
from embergrid.grid import STUDY_AREA, Grid, Period

_SCHEMA = (
    "trip_id bigint, pickup_ts timestamp_ntz, lon double, lat double, day date, "
    "month date, district_x int, district_y int"
)
# Small row groups have tight min/max statistics, which improves data skipping.
_ROW_GROUP_BYTES = 16 * 2**20

STUDY_DISTRICTS = Grid.over(STUDY_AREA, 0.25)


class TripStore:
    """A Parquet table partitioned by month and district, and Z-ordered within each partition.

    Queries prune partitions and use Parquet statistics to skip row groups and pages. Pickups
    outside ``districts`` are clamped to the nearest district, so outliers add no extra partitions.
    A store must be read with the same districts that it was written with.
    """

    def __init__(
        self, spark: SparkSession, path: str, districts: Grid = STUDY_DISTRICTS
    ):
        self._spark = spark
        self._path = path
        self._districts = districts

    def write(self, events: DataFrame) -> None:
        """Create the store from events with a ``trip_id``. The path must not already exist."""
        lon = col("lon")
        lat = col("lat")
        day = col("ts").cast("date")
        df = events.select(
            "trip_id",
            col("ts").alias("pickup_ts"),
            lon,
            lat,
            day.alias("day"),
            trunc(day, "month").alias("month"),
            self._district("x", lon).alias("district_x"),
            self._district("y", lat).alias("district_y"),
        )
        partition_cols = ["month", "district_x", "district_y"]
        # Break ties on trip_id so that pickups at one skewed location can be split across tasks.
        sort_cols = [*partition_cols, "curve", "trip_id"]
        sorted_df = (
            _with_z_order(df)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        writer = sorted_df.select(*df.columns).write.partitionBy(*partition_cols)
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self._path)

    def query(self, bounds: Sequence[float], period: Period | None = None) -> DataFrame:
        """The pickups in ``xmin, ymin, xmax, ymax``, edges included, during ``period`` or ever."""
        box = Box.from_numbers(bounds)
        predicate = box.contains(col("lon"), col("lat"))
        for axis, low, high in (("x", box.xmin, box.xmax), ("y", box.ymin, box.ymax)):
            district_range = self._district(axis, low), self._district(axis, high)
            predicate &= col(f"district_{axis}").between(*district_range)
        if period:
            predicate &= col("month").between(
                period.first_day.replace(day=1), period.last_day
            )
            predicate &= col("day").between(period.first_day, period.last_day)
        df = self._spark.read.schema(_SCHEMA).parquet(self._path)
        return df.filter(predicate).select("trip_id", "pickup_ts", "lon", "lat")

    def _district(self, axis: str, coordinate: Column) -> Column:
        span = self._districts.spans[axis]
        return clamp(
            floor(coordinate / self._districts.step), span.first, span.last
        ).cast("int")


def _with_z_order(points: DataFrame) -> DataFrame:
    """Add ``curve``, a Morton code that interleaves the bits of a point's level-0 tile indexes."""
    bits_df = points.withColumns(
        {"even": expr(unit_index("lon")), "odd": expr(unit_index("lat"))}
    )
    for shift in (16, 8, 4, 2, 1):
        mask = int(("0" * shift + "1" * shift) * (32 // shift), 2)
        bits_df = bits_df.withColumns(
            {
                name: shiftleft(name, shift).bitwiseOR(col(name)).bitwiseAND(mask)
                for name in ("even", "odd")
            }
        )
    return bits_df.select(
        *points.columns, (col("odd") * 2 + col("even")).alias("curve")
    )

"""Plans that build and update persisted tables in shared scratch space from a data folder."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from embergrid.grid import Period
from embergrid.jobs.fixes import CorrectedTrips, ZoneCountStore
from embergrid.jobs.trip_store import TripStore
from embergrid.plans import inputs
from embergrid.sources.scratch import create_scratch_folder
from embergrid.sources.tables import read_table

# Predefined range queries: a bounding box and an optional pickup date range.
RANGE_QUERIES = (
    ((-74.09, 40.68, -74.08, 40.69), Period(date(2011, 12, 24), date(2012, 1, 1))),
    ((-73.86, 40.56, -73.83, 40.58), Period(date(2012, 2, 1), date(2012, 2, 29))),
    ((-74.5, 40.5, -74.3, 40.9), None),
)


def merge_trip_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the stored trip table and return it."""
    table = CorrectedTrips(spark, create_scratch_folder(spark, "corrected-trips"))
    table.merge(
        read_table(spark, data_dir, "trip_fixes"), initial=inputs.trips(spark, data_dir)
    )
    return table.trips()


def refresh_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored zone counts before and after applying the corrections."""
    trips = inputs.trips(spark, data_dir)
    zones = inputs.zone_index(spark, data_dir)
    store = ZoneCountStore(create_scratch_folder(spark, "zone-counts"), trips, zones)
    store.initialize()
    counts_before = store.counts().withColumnRenamed("hotness", "hotness_before")
    store.apply(read_table(spark, data_dir, "trip_fixes"))
    counts_after = store.counts().withColumnRenamed("hotness", "hotness_after")
    return counts_before.join(counts_after, "rectangle", "full").fillna(0)


def spatial_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pickups and return the results of :data:`RANGE_QUERIES`, numbered from 1."""
    store = TripStore(spark, f"{create_scratch_folder(spark, 'trip-store')}/pickups")
    store.write(inputs.pickup_events(spark, data_dir))
    results = (
        store.query(bounds, period).select(lit(query_no).alias("query_no"), "*")
        for query_no, (bounds, period) in enumerate(RANGE_QUERIES, start=1)
    )
    return reduce(DataFrame.union, results)

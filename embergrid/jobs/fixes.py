"""Apply corrections to persisted trips and zone counts.

A fix is an ``upsert`` or ``delete`` of one trip. Conflicts are resolved by latest ``issued_at``
(nulls are oldest), then highest ``fix_id``. Both stores retain the latest fix per trip, including
delete tombstones, so fixes may arrive out of order, in any number of batches, and more than once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from embergrid.operators.joins import lookup_join
from embergrid.operators.parsing import parse_points
from embergrid.operators.range_count import count_points
from embergrid.operators.rectangle_index import RectangleIndex
from embergrid.operators.zones import hotness, zone_counts
from embergrid.sources.scratch import checkpoint, measured, create_local_dataframe
from embergrid.sources.snapshots import SnapshotStore
from embergrid.sources.tables import SCHEMAS

_TRIP_COLUMNS = ["trip_id", "pickup_time", "pickup_point"]


def rejection_reason() -> Column:
    """Return the reason a fix is invalid, or null if it is valid."""
    is_valid_action = coalesce(col("action").isin("upsert", "delete"), lit(False))
    return when(col("trip_id").isNull(), "no_trip_id").when(
        ~is_valid_action, "bad_action"
    )


def deduplicate_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest valid fix for each trip.

    Uses an aggregate rather than a window so that skewed keys are reduced before the shuffle.
    """
    sort_key = struct("issued_at", "fix_id", "action", "pickup_time", "pickup_point")
    valid_fixes = fixes.filter(rejection_reason().isNull())
    latest_fixes = valid_fixes.groupBy("trip_id").agg(F.max(sort_key).alias("winner"))
    return latest_fixes.select("trip_id", "winner.*")


class CorrectedTrips:
    """A persisted table of ``trip_id``, ``pickup_time``, ``pickup_point`` and applied ``fix_id``.

    Each merge rewrites the whole table in one pass, so prefer large batches of fixes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = SnapshotStore(spark, path)

    def trips(self) -> DataFrame:
        return self._store.current().table("trips")

    def rejected_fixes(self) -> DataFrame:
        """Return all distinct fixes rejected so far, each with its ``reason``."""
        return self._store.current().table("rejected")

    def merge(self, fixes: DataFrame, initial: DataFrame | None = None) -> None:
        """Apply ``fixes`` and publish a new snapshot. An empty store is seeded from ``initial``."""
        snapshot = self._store.latest()
        rejected = fixes.withColumn("reason", rejection_reason()).filter(
            col("reason").isNotNull()
        )
        if snapshot:
            trips = snapshot.table("trips")
            fixes = fixes.unionByName(snapshot.table("winners"))
            rejected = rejected.unionByName(snapshot.table("rejected"))
        elif initial is not None:
            trips = initial.select(
                *_TRIP_COLUMNS, lit(None).cast("long").alias("fix_id")
            )
        else:
            raise ValueError("The first merge into a store needs the initial trips")

        latest_fixes = measured(deduplicate_fixes(fixes))
        upserts = latest_fixes.frame.filter(col("action") == "upsert").select(
            *trips.columns
        )
        tables = {
            "trips": lookup_join(trips, latest_fixes, ["trip_id"], "anti").unionByName(
                upserts
            ),
            "winners": latest_fixes.frame,
            "rejected": rejected.distinct(),
        }
        self._store.publish(tables, snapshot)


class ZoneCountStore:
    """Persisted ``hotness`` of each zone with a pickup, based on the original trips plus fixes.

    A store is tied to one trips table and one set of zones. If either changes, create a new store.
    """

    def __init__(self, path: str, trips: DataFrame, zones: RectangleIndex):
        self._store = SnapshotStore(trips.sparkSession, path)
        self._trips = trips
        self._zones = zones

    def counts(self) -> DataFrame:
        """Return the current snapshot's counts. Later commits do not affect the result."""
        return self._store.current().table("counts")

    def initialize(self) -> None:
        """Compute initial counts from the original trips. No-op if the store already exists."""
        if self._store.latest() is None:
            empty_df = create_local_dataframe(
                self._trips.sparkSession, [], SCHEMAS["trip_fixes"]
            )
            counts = zone_counts(
                parse_points(self._trips, on_error="drop"), self._zones
            )
            self._store.publish({"counts": counts, "winners": empty_df}, None)

    def apply(self, fixes: DataFrame) -> None:
        """Retract the old pickup and add the new one for each trip whose latest fix changed."""
        snapshot = self._store.current()
        applied_fixes = snapshot.table("winners")
        latest_fixes = checkpoint(deduplicate_fixes(fixes.unionByName(applied_fixes)))
        changes = measured(
            latest_fixes.join(applied_fixes, ["trip_id", "fix_id"], "anti")
        )
        if not changes.rows:
            return

        def weight_pickups(df: DataFrame, weight: int) -> DataFrame:
            return df.select("pickup_point", lit(weight).alias("weight"))

        is_upsert = col("action") == "upsert"
        originals = lookup_join(
            self._trips.select(_TRIP_COLUMNS), changes, ["trip_id"], "semi"
        )
        superseded = lookup_join(
            applied_fixes.filter(is_upsert), changes, ["trip_id"], "semi"
        )
        changelog = (
            weight_pickups(originals.join(applied_fixes, "trip_id", "anti"), -1)
            .union(weight_pickups(superseded, -1))
            .union(weight_pickups(changes.frame.filter(is_upsert), 1))
        )
        deltas = count_points(
            parse_points(changelog, on_error="drop"), self._zones, col("weight")
        )
        counts = (
            deltas.select("rectangle", hotness())
            .unionByName(snapshot.table("counts"))
            .groupBy("rectangle")
            .agg(F.sum("hotness").alias("hotness"))
            .filter(col("hotness") > 0)
        )
        self._store.publish({"counts": counts, "winners": latest_fixes}, snapshot)

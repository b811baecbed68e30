"""Test the table stores with interrupted writes, redelivery and out-of-order corrections."""

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql.functions import col

from embergrid.grid import Period
from embergrid.jobs.cube_store import CubeStore
from embergrid.jobs.fixes import CorrectedTrips, ZoneCountStore
from embergrid.jobs.trip_store import TripStore
from embergrid.plans import inputs, stores_sql
from embergrid.sources.filesystem import Location
from embergrid.sources.snapshots import SnapshotStore
from embergrid.sources.tables import read_table, list_source_files
from tests.support import (
    assert_same_rows,
    with_read_counter,
    collect_rows,
    fetch_sql_rows,
    create_trips_df,
)


@contextmanager
def stopped_just_before_publishing():
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "rename", raise_interrupt)
        yield


def make_overlapping_batches(spark, data_dir):
    """Return all trip corrections as overlapping, out-of-order batches."""
    fixes_df = read_table(spark, data_dir, "trip_fixes")
    return [fixes_df.filter("fix_id >= 120"), fixes_df.filter("fix_id < 150"), fixes_df]


def test_reads_are_snapshot_isolated_and_stale_writes_fail(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current()
    first_snapshot = store.publish({"rows": spark.range(1)}, None)
    store.publish({"rows": spark.range(2)}, first_snapshot, author="second")
    with pytest.raises(FileExistsError):
        store.publish({"rows": spark.range(3)}, first_snapshot)
    assert (
        first_snapshot.table("rows").count(),
        store.current().table("rows").count(),
    ) == (1, 2)
    assert store.current().notes == {"author": "second"}


def test_writer_expires_only_its_own_snapshots(spark, tmp_path):
    snapshot = SnapshotStore(spark, str(tmp_path)).publish(
        {"rows": spark.range(1)}, None
    )
    store = SnapshotStore(spark, str(tmp_path), keep=2)
    for row_count in (2, 3, 4):
        snapshot = store.publish({"rows": spark.range(row_count)}, snapshot)
    assert sorted(int(path.name[:12]) for path in (tmp_path / "data").iterdir()) == [
        0,
        2,
        3,
    ]
    assert store.current().table("rows").count() == 4


def test_file_loads_share_scans_and_rewrite_only_affected_partitions(spark, tmp_path):
    def make_trip(source_file, month):
        pickup_time = f"2012-{month}-05 13:05:09"
        return {
            "source_file": source_file,
            "pickup_time": pickup_time,
            "pickup_point": "(-73.985,40.755)",
        }

    rows = [make_trip(f"{i}.csv", 1 + i % 3) for i in range(12)] * 2
    trips_df, rows_read = with_read_counter(create_trips_df(spark, rows))
    store = CubeStore(spark, str(tmp_path), keep=1)
    assert len(store.load_table(trips_df)) == 12 and rows_read.value == 2 * len(rows)
    assert [
        len(list(path.glob("cube/*=*"))) for path in (tmp_path / "data").iterdir()
    ] == [1] * 3
    assert sorted(collect_rows(store.cube())) == [
        (-7399, 4075, date(2012, month, 5), 8, 4) for month in (1, 2, 3)
    ]


def test_cube_load_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    trips_df = inputs.trips(spark, awkward_dir)
    first_file, *remaining_files = list_source_files(trips_df)
    store = CubeStore(spark, str(tmp_path))
    assert store.cube().isEmpty()
    assert store.load(first_file, trips_df.filter(col("source_file") == first_file))
    rows_before = collect_rows(store.cube())
    with stopped_just_before_publishing():
        store.load_table(trips_df)

    restarted = CubeStore(spark, str(tmp_path))
    assert (
        restarted.loaded_files() == [first_file]
        and collect_rows(restarted.cube()) == rows_before
    )
    assert restarted.load_table(trips_df) == remaining_files
    assert not restarted.load(first_file, trips_df)
    expected = fetch_sql_rows(awkward_dir, stores_sql.DAILY_CELL_COUNTS)
    assert_same_rows(restarted.cube().collect(), expected)


def test_merge_handles_overlapping_out_of_order_batches(spark, awkward_dir, tmp_path):
    table = CorrectedTrips(spark, str(tmp_path))
    first_batch, *remaining_batches = make_overlapping_batches(spark, awkward_dir)
    with pytest.raises(ValueError, match="initial trips"):
        table.merge(first_batch)
    table.merge(first_batch, initial=inputs.trips(spark, awkward_dir))
    rows_before = table.trips().collect()
    with stopped_just_before_publishing():
        table.merge(remaining_batches[0])
    assert_same_rows(table.trips().collect(), rows_before)

    expected = fetch_sql_rows(awkward_dir, stores_sql.MERGE_TRIP_FIXES)
    for batch in remaining_batches:
        table.merge(batch)
        assert_same_rows(table.trips().collect(), expected)
    expected_rejected = fetch_sql_rows(awkward_dir, stores_sql.REJECTED_FIXES)
    assert_same_rows(table.rejected_fixes().collect(), expected_rejected)


def test_incremental_zone_counts_match_full_recompute(spark, awkward_dir, tmp_path):
    trips_df = inputs.trips(spark, awkward_dir)
    zone_index = inputs.zone_index(spark, awkward_dir)
    store = ZoneCountStore(str(tmp_path), trips_df, zone_index)
    batches = make_overlapping_batches(spark, awkward_dir)
    store.initialize()
    with stopped_just_before_publishing():
        store.apply(batches[0])
    for batch in batches:
        store.initialize()
        store.apply(batch)
    expected = fetch_sql_rows(awkward_dir, stores_sql.REFRESH_ZONE_COUNTS)
    assert_same_rows(
        store.counts().collect(), [(zone, n) for zone, _, n in expected if n]
    )


def test_range_query_scans_small_fraction_of_rows(spark, medium_dir, tmp_path):
    events_df = inputs.pickup_events(spark, medium_dir)
    store = TripStore(spark, str(tmp_path / "store"))
    store.write(events_df)
    total_rows = store.query((-1e300, -1e300, 1e300, 1e300)).count()
    assert total_rows == events_df.count()

    def get_scanned_fraction(bounds, period=None):
        result_df = store.query(bounds, period)
        assert result_df.collect()
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value() / total_rows

    february = Period(date(2012, 2, 1), date(2012, 2, 29))
    assert get_scanned_fraction((-73.86, 40.56, -73.83, 40.58), february) < 0.05
    assert get_scanned_fraction((-74.5, 40.5, -74.3, 40.9)) < 0.2

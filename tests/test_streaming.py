"""Test the streaming jobs across batches, recreating the job each time to simulate a restart."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from embergrid.operators.parsing import parse_zones
from embergrid.operators.zones import index_zones
from embergrid.sources.scratch import create_local_dataframe
from embergrid.sources.snapshots import SnapshotStore
from embergrid.sources.tables import FEED_SCHEMA
from embergrid.streaming.feed import (
    deduplicate_by_message_id,
    deduplicate_within_partitions,
)
from embergrid.streaming.gate import LatenessLimits
from embergrid.streaming.replay import replay_feed, replay_lines
from embergrid.streaming.totals import (
    StreamingCubeJob,
    StreamingHotCellsJob,
    StreamingHotZonesJob,
)
from embergrid.streaming.windows import (
    CellSessionWindowJob,
    SurgeAlertJob,
    ZoneSlidingWindowJob,
)
from tests.support import (
    assert_same_rows,
    with_read_counter,
    collect_rows,
    create_texts_df,
    write_parquet,
)

CELL = (-7399, 4075)
ZONE = "-74,40.7,-73.9,40.8"


def at(seconds):
    """Return a timestamp offset from the start of the test time zone's 2:00-3:00 DST gap."""
    return datetime(2012, 3, 11, 2) + timedelta(seconds=seconds)


def make_message(message_id, seconds, lag=0, lon=-73.985):
    return (message_id, 1, at(seconds), lon, 40.755, at(seconds + lag))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes messages to the source directory and runs a new job instance."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def run_batch(job_class, messages, *args):
        write_parquet(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            "pickup_feed",
            messages,
        )
        job = job_class(spark, str(source_dir), str(tmp_path / "job"), *args)
        job.catch_up()
        return job

    return run_batch


@pytest.fixture
def zones(spark):
    return index_zones(
        parse_zones(create_texts_df(spark, "rectangle", [ZONE, ZONE, "0,0,1,1"]))
    )


def test_hot_zones_drops_duplicates_and_counts_late_messages(deliver, zones):
    month = 30 * 86_400
    job = deliver(
        StreamingHotZonesJob,
        [make_message(1, 0), make_message(1, 0), make_message(2, month)],
        zones,
    )
    assert collect_rows(job.result()) == [(ZONE, 4)]
    job = deliver(
        StreamingHotZonesJob,
        [make_message(1, 0), make_message(3, -month), make_message(4, 0, lon=None)],
        zones,
    )
    assert collect_rows(job.result()) == [(ZONE, 6)]


def test_skewed_messages_are_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(50_000, numPartitions=2).selectExpr(
        "least(id, 9) AS message_id"
    )
    assert sorted(collect_rows(deduplicate_by_message_id(skewed_df))) == [
        (i,) for i in range(10)
    ]
    assert deduplicate_within_partitions(skewed_df).count() < 20


def test_published_but_uncommitted_batch_is_counted_once(deliver, zones, monkeypatch):
    original_publish = SnapshotStore.publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(SnapshotStore, "publish", publish_and_crash)
        deliver(StreamingHotZonesJob, [make_message(1, 0)], zones)
    assert collect_rows(
        deliver(StreamingHotZonesJob, [make_message(2, 5)], zones).result()
    ) == [(ZONE, 4)]


def test_top_cells_update_with_each_batch(deliver):
    assert deliver(StreamingHotCellsJob, [make_message(1, 0)]).result().first()[:4] == (
        1,
        *CELL,
        11,
    )
    other_cell_messages = [
        make_message(message_id, 0, lon=-74.205) for message_id in (2, 3)
    ]
    ranked_df = deliver(
        StreamingHotCellsJob, [make_message(1, 0)] * 5 + other_cell_messages
    ).result()
    assert sorted(collect_rows(ranked_df.select("rank", "x"))) == [
        (1, -7421),
        (2, -7399),
    ]


def test_late_message_merges_sessions_and_closed_sessions_are_written_once(deliver):
    job = deliver(
        CellSessionWindowJob,
        [make_message(1, 0), make_message(2, 1200), make_message(3, 1800.000001)],
    )
    assert job.closed().isEmpty() and job.still_open().count() == 3

    deliver(
        CellSessionWindowJob,
        [
            make_message(4, 600, lag=3600),
            make_message(2, 1200),
            make_message(5, 20_000),
        ],
    )
    job = deliver(CellSessionWindowJob, [make_message(1, 0), make_message(6, 20_600)])
    assert sorted(collect_rows(job.closed())) == [
        (*CELL, at(0), at(1200), 3),
        (*CELL, at(1800.000001), at(1800.000001), 1),
    ]
    assert collect_rows(job.still_open()) == [(*CELL, at(20_000), at(20_600), 2)]


def test_clock_skew_does_not_drop_message_at_lateness_limit(deliver, zones):
    invalid_messages = [
        make_message(2, 10**9, lag=3600 - 10**9),
        make_message(3, -1, lag=3601),
        make_message(4, 0, lag=3600, lon=None),
    ]
    deliver(
        ZoneSlidingWindowJob,
        [make_message(1, 7200, lag=-3600), *invalid_messages],
        zones,
    )
    job = deliver(
        ZoneSlidingWindowJob, [make_message(5, 0, lag=3600), *invalid_messages], zones
    )
    window_starts = [offset - 900 * i for offset in (0, 7200) for i in range(4)]
    assert_same_rows(
        job.result().collect(), [(ZONE, at(start), 1) for start in window_starts]
    )
    assert sorted(collect_rows(job.set_aside().select("message_id", "reason"))) == [
        (2, "early"),
        (3, "late"),
        (4, "bad_position"),
    ]


def test_counts_messages_at_and_before_unix_epoch(deliver):
    timestamps = [
        datetime(1600, 1, 1),
        datetime(1969, 12, 31, 12),
        datetime(1970, 1, 1),
    ]
    first, *remaining = [
        (i, 1, ts, -73.985, 40.755, ts) for i, ts in enumerate(timestamps)
    ]
    deliver(CellSessionWindowJob, [first])
    sessions_df = deliver(CellSessionWindowJob, remaining).result()
    assert sorted(collect_rows(sessions_df)) == [
        (*CELL, ts, ts, 1) for ts in timestamps
    ]


def test_messages_in_delayed_file_are_counted_or_quarantined(deliver):
    watermark = 36_000 - LatenessLimits().watermark_delay
    deliver(CellSessionWindowJob, [make_message(1, 36_000)])
    job = deliver(
        CellSessionWindowJob,
        [
            make_message(2, 0),
            make_message(3, watermark),
            make_message(4, watermark + 1),
        ],
    )
    assert sorted(row.first_ts for row in job.result().collect()) == [
        at(watermark + 1),
        at(36_000),
    ]
    quarantined = collect_rows(job.set_aside().select("message_id", "reason"))
    assert sorted(quarantined) == [(2, "out_of_order"), (3, "out_of_order")]


def test_running_windowed_job_consumes_lateness_filter_output(spark, tmp_path):
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    job = CellSessionWindowJob(spark, str(source_dir), str(tmp_path / "job"))
    queries = job.start()
    write_parquet(
        source_dir / "_upload",
        "pickup_feed",
        [make_message(1, 0), make_message(2, 20_000)],
    )
    (source_dir / "_upload").rename(source_dir / "first.parquet")
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert collect_rows(job.closed()) == [(*CELL, at(0), at(0), 1)]


class RecordingJobStub:
    """Job stub that records the rows available in the source on each run."""

    def __init__(self, source, reader):
        self.source = source
        self._read = reader
        self._seen = []

    def catch_up(self, more_to_come):
        self._seen.append(sorted(collect_rows(self._read(self.source))))

    def result(self):
        return self._seen


def test_replay_feed_preserves_order_with_bounded_scan_count(spark, tmp_path):
    rows = [make_message(i, i // 3) for i in range(120)]
    archive_df, rows_read = with_read_counter(
        create_local_dataframe(spark, rows[::-1], FEED_SCHEMA)
    )
    rows_per_run = replay_feed(
        archive_df, RecordingJobStub(str(tmp_path), spark.read.parquet), min_waves=12
    )
    assert len(rows_per_run) == 12 and rows_per_run[-1] == rows
    assert all(run_rows == rows[: len(run_rows)] for run_rows in rows_per_run)
    assert rows_read.value <= 3 * len(rows)


def test_replay_lines_splits_single_file_across_batches(spark, tmp_path):
    archive_df = spark.range(0, 100, 1, 1).selectExpr(
        "'one' AS file_name", "string(id) AS line"
    )
    rows_per_run = replay_lines(
        archive_df, RecordingJobStub(str(tmp_path), spark.read.text), min_waves=10
    )
    assert list(map(len, rows_per_run)) == list(range(10, 101, 10))


def test_surge_alerts_use_same_rule_for_open_and_closed_windows(deliver):
    def make_pickups(hour, count):
        return [make_message(100 * hour + i, 3600 * hour + i) for i in range(count)]

    job = deliver(SurgeAlertJob, make_pickups(0, 18) + make_pickups(1, 3))
    assert (
        collect_rows(job.result())
        == collect_rows(job.still_open())
        == [(*CELL, at(0), 18, 0)]
    )
    job = deliver(
        SurgeAlertJob, make_pickups(24, 3) + make_pickups(25, 3) + make_pickups(26, 2)
    )
    assert collect_rows(job.closed()) == [(*CELL, at(0), 18, 0)]
    assert collect_rows(job.still_open()) == [(*CELL, at(25 * 3600), 3, 6)]


def test_running_job_ingests_trip_files_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # Synthetic test lines; the second is deliberately malformed.
    valid_line = "a;2009-01-15 13:05:00;b;c;d;(-73.985,40.755)"
    malformed_line = "a;never;b;c;d;(0,0)"
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    (source_dir / "first.csv").write_text(f"{valid_line}\n\n{malformed_line}\n")
    original_conf = spark.conf.getAll

    job = StreamingCubeJob(spark, str(source_dir), str(tmp_path / "job"))
    for query in job.start(processingTime="1 second"):
        query.processAllAvailable()
        query.stop()
    assert collect_rows(job.result()) == [(*CELL, 15, 1)]

    (source_dir / "second.csv").write_text(f"{valid_line}\n{valid_line}\n")
    job.catch_up()
    assert collect_rows(job.result()) == [(*CELL, 15, 3)]
    assert collect_rows(job.quarantine()) == [("first.csv", malformed_line, "bad_time")]
    assert spark.conf.getAll == original_conf

"""Splits the feed into admitted and rejected messages before a watermark is applied.

A watermark drops late rows without reporting which ones, so this filter runs upstream of it. The
filter tracks its own high-water mark, the latest admitted pickup time, and rejects messages that
are too far behind it. A query that reads the admitted batches in order has seen no later event
time, so its watermark drops nothing.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_micros, when

from embergrid.functions.clock import HOUR_SECONDS, to_event_time
from embergrid.sources.filesystem import Location
from embergrid.sources.tables import FEED_SCHEMA
from embergrid.streaming.feed import to_feed_events, rejection_reason

_ADMITTED_SCHEMA = "message_id bigint, ts timestamp_ntz, lon double, lat double"


@dataclass(frozen=True)
class LatenessLimits:
    """Tolerances, in seconds, for feed timestamps. Messages that exceed them are rejected.

    Attributes:
        max_lag: maximum absolute difference between a message's pickup and arrival times.
        disorder: how far files may be out of arrival order.
    """

    max_lag: int = HOUR_SECONDS
    disorder: int = 10 * 60

    @property
    def watermark_delay(self) -> int:
        """Delay that tolerates a message ``max_lag`` early followed by one ``max_lag`` late."""
        return 2 * self.max_lag + self.disorder + 1


class BatchAdmissionFilter:
    """Filters each batch and commits it to a subdirectory of ``folder`` with an atomic rename."""

    def __init__(self, spark: SparkSession, folder: str, lateness: LatenessLimits):
        self._spark = spark
        self._folder = folder
        self._lateness = lateness

    def sort(self, messages: DataFrame, batch_id: int) -> None:
        """Write a batch's admitted and rejected messages. Already committed batches are skipped."""
        if self._batch(batch_id).exists():
            return
        high_water_mark = (
            json.loads((self._batch(batch_id - 1) / "mark").read_text())
            if batch_id
            else 0
        )
        cutoff = high_water_mark - self._lateness.watermark_delay * 1_000_000
        out_of_order = when(
            unix_micros(to_event_time(col("pickup_ts"))) <= cutoff, "out_of_order"
        )
        reason = coalesce(rejection_reason(self._lateness.max_lag), out_of_order)
        validated = messages.withColumn("reason", reason)

        staging_dir = Location(self._spark, f"{self._folder}/_draft-{uuid.uuid4().hex}")
        validated.filter("reason IS NOT NULL").write.parquet(f"{staging_dir}/set_aside")
        events = to_feed_events(validated.filter("reason IS NULL"))
        events.select("message_id", "ts", "lon", "lat").write.parquet(
            f"{staging_dir}/admitted"
        )
        admitted = self._spark.read.schema(_ADMITTED_SCHEMA).parquet(
            f"{staging_dir}/admitted"
        )
        max_event_time = admitted.agg(unix_micros(to_event_time(F.max("ts")))).first()[
            0
        ]
        (staging_dir / "mark").write_text(
            json.dumps(max(high_water_mark, max_event_time or 0))
        )
        staging_dir.rename(self._batch(batch_id))

    def admitted(self, session: SparkSession) -> DataFrame:
        """Return the stream of admitted events, including duplicates."""
        return session.readStream.schema(_ADMITTED_SCHEMA).parquet(
            self._all("admitted")
        )

    def set_aside(self) -> DataFrame:
        """Return the rejected deliveries, each with its ``reason``."""
        reader = self._spark.read.schema(f"{FEED_SCHEMA}, reason string")
        return reader.parquet(self._all("set_aside"))

    def _batch(self, batch_id: int) -> Location:
        return Location(self._spark, f"{self._folder}/batch-{batch_id:012d}")

    def _all(self, subdir: str) -> str:
        return f"{self._folder}/batch-*/{subdir}"

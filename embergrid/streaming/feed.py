"""The live pickup feed: Parquet files of messages that may include duplicate deliveries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import DataStreamReader

from embergrid.functions.clock import seconds_interval, to_event_time
from embergrid.functions.numeric import is_finite
from embergrid.sources.tables import FEED_SCHEMA


def read_feed(reader: DataStreamReader, folder: str) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream of messages."""
    return reader.schema(FEED_SCHEMA).parquet(folder)


def has_valid_position() -> Column:
    """Return whether ``lon`` and ``lat`` are both finite. The result is never null."""
    return coalesce(is_finite(col("lon")) & is_finite(col("lat")), lit(False))


def to_feed_events(messages: DataFrame) -> DataFrame:
    """Keep messages with a valid position and a pickup time, renaming ``pickup_ts`` to ``ts``."""
    valid_messages = messages.filter(
        has_valid_position() & col("pickup_ts").isNotNull()
    )
    return valid_messages.withColumnRenamed("pickup_ts", "ts")


def rejection_reason(max_lag: int) -> Column:
    """Return the reason a message is excluded from time windows, or null if it is valid.

    Lateness is computed from the message's own timestamps, so it does not depend on batching.
    """
    lag = col("received_at") - col("pickup_ts")
    return (
        when(~has_valid_position(), "bad_position")
        .when(lag.isNull(), "no_time")
        .when(lag > seconds_interval(max_lag), "late")
        .when(lag < seconds_interval(-max_lag), "early")
    )


def deduplicate_by_message_id(messages: DataFrame) -> DataFrame:
    """Drop duplicates regardless of delay by keeping every ``message_id`` in state."""
    return deduplicate_within_partitions(messages).dropDuplicates(["message_id"])


def deduplicate_with_watermark(events: DataFrame, delay: int) -> DataFrame:
    """Add ``event_time`` with a watermark delay of ``delay`` seconds and drop duplicates.

    Duplicates share an event time, so a message's state can be evicted once the watermark passes it.
    """
    return (
        deduplicate_within_partitions(events)
        .withColumn("event_time", to_event_time(col("ts")))
        .withWatermark("event_time", f"{delay} seconds")
        .dropDuplicates(["message_id", "event_time"])
    )


def deduplicate_within_partitions(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` shuffles every row. Without this step, a producer that keeps
    resending one message would create a hot key and overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["message_id"], return_index=True)[1])

    return messages.mapInArrow(deduplicate_batches, messages.schema)

"""Event-time windows over the live feed, with bounded state."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from embergrid.functions.clock import HOUR_SECONDS, from_event_time, seconds_interval
from embergrid.grid import STUDY_PLANE, Grid
from embergrid.operators.cells import events_in_grid
from embergrid.operators.rectangle_index import RectangleIndex
from embergrid.streaming.feed import deduplicate_with_watermark, read_feed
from embergrid.streaming.gate import BatchAdmissionFilter, LatenessLimits
from embergrid.streaming.job import StreamJob


class WindowedJob(StreamJob):
    """Appends finalized windows to a table and rejected messages to a side output."""

    schema: str

    def __init__(
        self, spark: SparkSession, source: str, folder: str, lateness: LatenessLimits
    ):
        super().__init__(spark, source, folder)
        self._lateness = lateness
        self._gate = BatchAdmissionFilter(spark, f"{folder}/gate", lateness)

    def closed(self) -> DataFrame:
        """Return the rows of finalized windows, which later messages cannot change."""
        return self._appended("closed", self.schema)

    def still_open(self) -> DataFrame:
        """Return the rows of windows still open after the last batch, read from the state store."""
        state = self.spark.read.format("statestore").load(self._checkpoint("closed"))
        return self._report(self._from_state(state))

    def result(self) -> DataFrame:
        """Return closed and open windows. Call after :meth:`catch_up` so both reflect the same batch."""
        return self.closed().unionByName(self.still_open())

    def set_aside(self) -> DataFrame:
        """Return the distinct rejected messages, each with its ``reason``.

        The reason ``out_of_order`` marks a delivery that arrived after its windows had closed. It
        may duplicate a message that was counted, since IDs are evicted from state by then.
        """
        return self._gate.set_aside().distinct()

    @abstractmethod
    def _aggregate(self, events: DataFrame) -> DataFrame:
        """Apply the windowed aggregation to events with an ``event_time`` column."""

    @abstractmethod
    def _from_state(self, state: DataFrame) -> DataFrame:
        """Convert state store rows to the aggregation's output schema."""

    @abstractmethod
    def _report(self, windows: DataFrame) -> DataFrame:
        """Convert aggregated rows to output rows matching :attr:`schema`."""

    def _outputs(self, reader: DataStreamReader) -> dict[str, DataStreamWriter]:
        messages = read_feed(reader, self.source)
        events = self._gate.admitted(messages.sparkSession)
        windows = self._aggregate(
            deduplicate_with_watermark(events, self._lateness.watermark_delay)
        )
        return {
            "gate": messages.writeStream.foreachBatch(self._gate.sort),
            "closed": self._append(self._report(windows), "closed"),
        }


class ZoneSlidingWindowJob(WindowedJob):
    """Counts pickups per zone in sliding windows."""

    schema = "rectangle string, window_start timestamp_ntz, pickups bigint"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        zones: RectangleIndex,
        length: str = "60 minutes",
        slide: str = "15 minutes",
        lateness: LatenessLimits = LatenessLimits(),
    ):
        super().__init__(spark, source, folder, lateness)
        self._zones = zones
        self._length = length
        self._slide = slide

    def _aggregate(self, events: DataFrame) -> DataFrame:
        matches = self._zones.describe(self._zones.join(events), "rectangle")
        window = F.window("event_time", self._length, self._slide)
        return matches.groupBy(window, "rectangle").agg(count("*").alias("pickups"))

    def _from_state(self, state: DataFrame) -> DataFrame:
        return state.select("key.*", "value.*").toDF("window", "rectangle", "pickups")

    def _report(self, windows: DataFrame) -> DataFrame:
        window_start = from_event_time(col("window.start")).alias("window_start")
        return windows.select("rectangle", window_start, "pickups")


class CellSessionWindowJob(WindowedJob):
    """Counts pickups per cell in session windows with an inactivity gap of ``max_gap`` seconds."""

    schema = (
        "x int, y int, first_ts timestamp_ntz, last_ts timestamp_ntz, pickups bigint"
    )
    # Merge sessions before the shuffle so a hot cell does not send all its messages to one task.
    default_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        plane: Grid = STUDY_PLANE,
        max_gap: int = 600,
        lateness: LatenessLimits = LatenessLimits(),
    ):
        super().__init__(spark, source, folder, lateness)
        self._plane = plane
        self._max_gap = max_gap

    def _aggregate(self, events: DataFrame) -> DataFrame:
        session_window = F.session_window("event_time", f"{self._max_gap} seconds")
        cell_events = events_in_grid(events, self._plane)
        return cell_events.groupBy(session_window, "x", "y").agg(
            count("*").alias("pickups")
        )

    def _from_state(self, state: DataFrame) -> DataFrame:
        return state.select("value.*").toDF("session_window", "x", "y", "pickups")

    def _report(self, windows: DataFrame) -> DataFrame:
        first_ts = from_event_time(col("session_window.start"))
        last_ts = from_event_time(col("session_window.end")) - seconds_interval(
            self._max_gap
        )
        return windows.select(
            "x", "y", first_ts.alias("first_ts"), last_ts.alias("last_ts"), "pickups"
        )


class SurgeAlertJob(WindowedJob):
    """Flags hours in which a cell's pickups exceed ``factor`` times its trailing hourly mean.

    One sliding window covers an hour and its lookback period, so both counts finalize together.
    """

    schema = "x int, y int, hour_start timestamp_ntz, pickups bigint, previous_pickups bigint"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        plane: Grid = STUDY_PLANE,
        past_hours: int = 24,
        factor: float = 4,
        min_pickups: int = 3,
        lateness: LatenessLimits = LatenessLimits(),
    ):
        super().__init__(spark, source, folder, lateness)
        self._plane = plane
        self._past_hours = past_hours
        self._factor = factor
        self._min_pickups = min_pickups

    def _aggregate(self, events: DataFrame) -> DataFrame:
        window = F.window("event_time", f"{self._past_hours + 1} hours", "1 hour")
        in_last_hour = unix_seconds("window.end") - col("second") <= HOUR_SECONDS
        # Use a sum, since the state reader cannot distinguish two aggregation buffers named "count".
        pickups = F.sum(in_last_hour.cast("long"))
        return (
            events_in_grid(events, self._plane)
            .select(window, "x", "y", unix_seconds("event_time").alias("second"))
            .groupBy("window", "x", "y")
            .agg(count("*").alias("all_hours"), pickups.alias("pickups"))
        )

    def _from_state(self, state: DataFrame) -> DataFrame:
        return state.select("key.*", "value.*").toDF(
            "window", "x", "y", "all_hours", "pickups"
        )

    def _report(self, windows: DataFrame) -> DataFrame:
        pickups = col("pickups")
        previous_pickups = col("all_hours") - pickups
        window_end = from_event_time(col("window.end"))
        hour_start = (window_end - seconds_interval(HOUR_SECONDS)).alias("hour_start")
        return (
            windows.filter(pickups >= self._min_pickups)
            .filter(pickups * self._past_hours > previous_pickups * self._factor)
            .select(
                "x",
                "y",
                hour_start,
                pickups,
                previous_pickups.alias("previous_pickups"),
            )
        )

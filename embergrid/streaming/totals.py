"""Running totals over all input so far. These jobs have no watermark and never drop late data.

The trade-off for feed jobs is unbounded state: to detect duplicates after any delay, every message
ID stays in the state store, which is distributed across all partitions and kept on disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from embergrid.grid import STUDY_GRID, Grid
from embergrid.jobs.ingest import validate_lines
from embergrid.operators.cells import cell_counts, events_in_grid
from embergrid.operators.getis_ord import TOP_CELLS, gi_star, top_cells
from embergrid.operators.rectangle_index import RectangleIndex
from embergrid.operators.zones import hotness
from embergrid.sources.text_files import LINE_SCHEMA
from embergrid.streaming.feed import (
    to_feed_events,
    has_valid_position,
    deduplicate_by_message_id,
    read_feed,
)
from embergrid.streaming.job import StreamJob

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingCubeJob(StreamJob):
    """Aggregates incoming trip files into the cube and quarantines invalid lines."""

    def __init__(
        self, spark: SparkSession, source: str, folder: str, grid: Grid = STUDY_GRID
    ):
        super().__init__(spark, source, folder)
        self._grid = grid

    def result(self) -> DataFrame:
        return self._published("cube")

    def quarantine(self) -> DataFrame:
        """Return each invalid line with its ``file_name`` and ``reason``."""
        return self._appended(
            "quarantine", "file_name string, line string, reason string"
        )

    def _outputs(self, reader: DataStreamReader) -> dict[str, DataStreamWriter]:
        lines = reader.schema(LINE_SCHEMA).text(self.source)
        validated = validate_lines(
            lines.select(col("_metadata.file_name").alias("file_name"), "line")
        )
        status = col("status")
        invalid = validated.filter(status != "ok").select(
            "file_name", "line", status.alias("reason")
        )
        return {
            "cube": self._publish(
                cell_counts(validated.filter(status == "ok"), self._grid), "cube"
            ),
            "quarantine": self._append(invalid, "quarantine"),
        }


class StreamingHotZonesJob(StreamJob):
    """Computes the ``hotness`` of every zone with at least one pickup in the feed."""

    default_settings = _ROCKSDB_STATE_STORE_CONF

    def __init__(
        self, spark: SparkSession, source: str, folder: str, zones: RectangleIndex
    ):
        super().__init__(spark, source, folder)
        self._zones = zones

    def result(self) -> DataFrame:
        return self._published("hot_zones")

    def _outputs(self, reader: DataStreamReader) -> dict[str, DataStreamWriter]:
        points = read_feed(reader, self.source).filter(has_valid_position())
        deduplicated = deduplicate_by_message_id(
            points.select("message_id", "lon", "lat")
        )
        # Key state by the rectangle text, since rebuilding the index may assign different zone IDs.
        matches = self._zones.describe(
            self._zones.join(deduplicated), "rectangle", "listed"
        )
        totals = matches.groupBy("rectangle", "listed").agg(count("*").alias("pickups"))
        return {
            "hot_zones": self._publish(
                totals.select("rectangle", hotness()), "hot_zones"
            )
        }


class StreamingHotCellsJob(StreamJob):
    """Ranks the feed's top ``k`` cells by Gi*, recomputing the scores after every batch."""

    default_settings = _ROCKSDB_STATE_STORE_CONF

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        grid: Grid = STUDY_GRID,
        k: int = TOP_CELLS,
    ):
        super().__init__(spark, source, folder)
        self._grid = grid
        self._k = k

    def result(self) -> DataFrame:
        return self._published("hot_cells")

    def _outputs(self, reader: DataStreamReader) -> dict[str, DataStreamWriter]:
        axes = self._grid.axes
        events = events_in_grid(
            to_feed_events(read_feed(reader, self.source)), self._grid
        )
        deduplicated = deduplicate_by_message_id(events.select("message_id", *axes))
        cube = deduplicated.groupBy(*axes).agg(count("*").alias("trips"))
        return {"hot_cells": self._publish(cube, "hot_cells", self._hottest)}

    def _hottest(self, cube: DataFrame) -> DataFrame:
        ranked = top_cells(gi_star(cube, self._grid), self._k)
        return ranked.select("rank", *self._grid.axes, "g_score")

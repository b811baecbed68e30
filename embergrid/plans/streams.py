"""Plans that replay a complete archive through the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.plans.inputs import zone_index
from embergrid.sources.scratch import create_scratch_folder
from embergrid.sources.tables import read_table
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


def stream_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trip files through a watched folder and return the final cube."""
    job = StreamingCubeJob(spark, *_create_stream_folders(spark))
    return replay_lines(read_table(spark, data_dir, "trip_lines"), job)


def stream_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's hotness after replaying the feed."""
    job = StreamingHotZonesJob(
        spark, *_create_stream_folders(spark), zone_index(spark, data_dir)
    )
    return replay_feed(_read_feed(spark, data_dir), job)


def stream_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cells by Gi* score after replaying the feed."""
    return replay_feed(
        _read_feed(spark, data_dir),
        StreamingHotCellsJob(spark, *_create_stream_folders(spark)),
    )


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone in one-hour windows that slide every 15 minutes."""
    job = ZoneSlidingWindowJob(
        spark, *_create_stream_folders(spark), zone_index(spark, data_dir)
    )
    return replay_feed(_read_feed(spark, data_dir), job)


def stream_cell_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each cell's pickups into session windows."""
    return replay_feed(
        _read_feed(spark, data_dir),
        CellSessionWindowJob(spark, *_create_stream_folders(spark)),
    )


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours when a cell's pickup count far exceeded its trailing 24-hour average."""
    return replay_feed(
        _read_feed(spark, data_dir),
        SurgeAlertJob(spark, *_create_stream_folders(spark)),
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pickup_feed")


def _create_stream_folders(spark: SparkSession) -> tuple[str, str]:
    """Create a scratch folder and return the job's input and output paths under it."""
    folder = create_scratch_folder(spark, "stream")
    return f"{folder}/arrivals", f"{folder}/job"

"""Resumable backfill of hot cells, with one CSV output directory per source file."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from embergrid.grid import STUDY_GRID, Grid
from embergrid.operators.getis_ord import TOP_CELLS, hot_cells
from embergrid.operators.parsing import parse_events
from embergrid.sources.filesystem import Location
from embergrid.sources.names import folder_name, folder_names
from embergrid.sources.scratch import checkpoint
from embergrid.sources.tables import filter_by_source_files, list_source_files
from embergrid.sources.text_files import SUCCESS_MARKER, read_result, write_results

_SCHEMA = "source_file string, rank int, x int, y int, z int, g_score double"


def result_folder(output: str, source_file: str) -> str:
    """Return a source file's partition path, a direct child of ``output`` for any file name."""
    return f"{output}/cells={folder_name(source_file)}"


def backfill_hot_cells(
    trips: DataFrame,
    output: str,
    grid: Grid = STUDY_GRID,
    k: int = TOP_CELLS,
    files_per_write: int = 500,
) -> list[str]:
    """Write hot cells for each ``source_file`` with no completed partition; return those files.

    Cells for all pending files are ranked in a single scan of the trips. Partitions are written in
    parallel, in batches of ``files_per_write``, and are complete only with a success marker.
    """
    spark = trips.sparkSession
    pending_files = [
        name
        for name in list_source_files(trips)
        if not _is_finished(spark, result_folder(output, name))
    ]
    if not pending_files:
        return pending_files
    events = parse_events(filter_by_source_files(trips, pending_files), on_error="drop")
    ranked_df = checkpoint(hot_cells(events, grid, k, by=["source_file"]))
    for batch_files in batched(pending_files, files_per_write):
        batch_df = ranked_df.filter(col("source_file").isin(*batch_files))
        output_df = batch_df.withColumn("cells", folder_names("source_file"))
        write_results(output_df, output, by="cells", order="rank")
        for name in batch_files:
            _success_marker(spark, result_folder(output, name)).write_text("")
    return pending_files


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """Read all completed backfill partitions."""
    paths = (f"{output}/{name}" for name in Location(spark, output).names())
    completed = [path for path in paths if _is_finished(spark, path)]
    return read_result(spark, completed, _SCHEMA, multiline=True).fillna(
        "", ["source_file"]
    )


def _success_marker(spark: SparkSession, folder: str) -> Location:
    return Location(spark, f"{folder}/{SUCCESS_MARKER}")


def _is_finished(spark: SparkSession, folder: str) -> bool:
    return _success_marker(spark, folder).exists()

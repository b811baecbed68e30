"""A persisted cube of daily cell counts, loaded incrementally one source file at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, trunc

from embergrid.grid import STUDY_PLANE, Grid
from embergrid.operators.cells import cell_counts
from embergrid.operators.parsing import parse_events
from embergrid.sources.names import folder_name, folder_names
from embergrid.sources.scratch import (
    checkpoint,
    create_scratch_folder,
    create_local_dataframe,
)
from embergrid.sources.snapshots import SnapshotStore
from embergrid.sources.tables import filter_by_source_files, list_source_files

_SCHEMA = "x int, y int, day date, trips bigint, files int"
_CELL = ("x", "y", "day")


class CubeStore:
    """Counts of ``trips`` and contributing source ``files`` per cell and day.

    The cube and the list of loaded files are committed atomically, so an interrupted load has no
    effect and a redelivered file is skipped. The cube is partitioned by month, and a load rewrites
    only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grid: Grid = STUDY_PLANE,
        keep: int | None = None,
    ):
        self._spark = spark
        self._store = SnapshotStore(spark, path, keep)
        self._plane = grid

    def loaded_files(self) -> list[str]:
        """Return the source files in the cube, in load order."""
        snapshot = self._store.latest()
        return snapshot.notes["loaded_files"] if snapshot else []

    def cube(self) -> DataFrame:
        snapshot = self._store.latest()
        return (
            snapshot.table("cube")
            if snapshot
            else create_local_dataframe(self._spark, [], _SCHEMA)
        )

    def load(self, source_file: str, trips: DataFrame) -> bool:
        """Load one file's trips without rereading earlier files; return whether it was new."""
        if source_file in self.loaded_files():
            return False
        self._merge(source_file, checkpoint(self._counts(trips)))
        return True

    def load_table(self, trips: DataFrame) -> list[str]:
        """Load each new ``source_file`` in a table separately, in order, and return their names.

        A single scan computes cell counts for all files, even if their rows are interleaved.
        """
        loaded = set(self.loaded_files())
        new_files = [name for name in list_source_files(trips) if name not in loaded]
        if not new_files:
            return new_files
        staging_dir = f"{create_scratch_folder(self._spark, 'deliveries')}/counts"
        counts = self._counts(filter_by_source_files(trips, new_files), "source_file")
        counts_by_file = counts.select(
            *_CELL, "trips", folder_names("source_file").alias("file")
        )
        counts_by_file.write.partitionBy("file").parquet(staging_dir)
        staged_df = self._spark.read.schema(counts_by_file.schema).parquet(staging_dir)
        for name in new_files:
            self._merge(name, staged_df.filter(col("file") == folder_name(name)))
        return new_files

    def _counts(self, trips: DataFrame, *group_cols: str) -> DataFrame:
        events = parse_events(trips, on_error="drop").withColumn(
            "day", col("ts").cast("date")
        )
        return cell_counts(events, self._plane, by=[*group_cols, "day"])

    def _merge(self, source_file: str, counts: DataFrame) -> None:
        snapshot = self._store.latest()
        month = trunc("day", "month").cast("string")
        cube = counts.select(*_CELL, "trips", lit(1).alias("files"))
        if snapshot:
            affected_months = counts.agg(collect_set(month)).first()[0]
            cube = (
                cube.unionByName(snapshot.table("cube", affected_months))
                .groupBy(*_CELL)
                .agg(
                    F.sum("trips").alias("trips"),
                    F.sum("files").cast("int").alias("files"),
                )
            )
        loaded = snapshot.notes["loaded_files"] if snapshot else []
        self._store.publish(
            {"cube": cube}, snapshot, month, loaded_files=[*loaded, source_file]
        )

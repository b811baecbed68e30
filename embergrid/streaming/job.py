"""Base class for streaming jobs: directory layout, session configuration and run modes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from embergrid.sources.scratch import cached
from embergrid.sources.snapshots import SnapshotStore


class StreamJob(ABC):
    """Streams files from ``source`` and writes outputs and checkpoints under ``folder``.

    A job can be stopped at any time. A new job on the same directories resumes from the
    checkpoints with exactly-once semantics.
    """

    # Default Spark configuration. Values set on the caller's session take precedence.
    default_settings: ClassVar[dict[str, str]] = {}
    # Number of published snapshots that a running job retains; None retains all.
    snapshots_kept: int | None = 100

    def __init__(self, spark: SparkSession, source: str, folder: str):
        self.spark = spark
        self.source = source
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input so far. Requires at least one completed batch."""

    @abstractmethod
    def _outputs(self, reader: DataStreamReader) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name. A query may read the output of earlier ones."""

    def start(
        self, max_files_per_batch: int | None = None, **trigger: Any
    ) -> list[StreamingQuery]:
        """Start the job with an optional trigger, such as ``processingTime="1 minute"``."""
        reader = _create_streaming_session(self.spark, self.default_settings).readStream
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        queries = []
        with ExitStack() as cleanup_on_error:
            for name, writer in self._outputs(reader).items():
                queries.append(self._start(name, writer, trigger))
                cleanup_on_error.callback(queries[-1].stop)
            cleanup_on_error.pop_all()
        return queries

    def catch_up(self, more_to_come: bool = False) -> None:
        """Process all available files, then stop.

        With ``more_to_come``, skip the final no-data micro-batch that closes windows; the next run
        closes them.
        """
        settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(not more_to_come)
        }
        session = _create_streaming_session(
            self.spark, self.default_settings | settings
        )
        for name, writer in self._outputs(session.readStream).items():
            query = self._start(name, writer, {"availableNow": True})
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _start(
        self, name: str, writer: DataStreamWriter, trigger: dict
    ) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self._checkpoint(name))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def _checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def _append(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Append to a Parquet sink, whose metadata log gives exactly-once output across restarts."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _appended(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _publish(
        self,
        totals: DataFrame,
        name: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Publish a full snapshot of the aggregate after each batch, so retries are idempotent."""
        store = SnapshotStore(self.spark, f"{self.folder}/{name}", self.snapshots_kept)
        snapshot = store.latest()

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal snapshot
            with cached(batch_df) as cached_df:
                # Evaluate every partition once, which commits the batch's state.
                cached_df.count()
                output_df = transform(cached_df) if transform else cached_df
                snapshot = store.publish({name: output_df}, snapshot, batch_id=batch_id)

        return totals.writeStream.outputMode("complete").foreachBatch(publish_batch)

    def _published(self, name: str) -> DataFrame:
        return SnapshotStore(self.spark, f"{self.folder}/{name}").current().table(name)


def _create_streaming_session(
    spark: SparkSession, defaults: dict[str, str]
) -> SparkSession:
    """Return a copy of the session with streaming defaults, leaving the caller's unchanged.

    The number of state stores is permanently fixed at one per shuffle partition, and AQE cannot
    coalesce them. The default here is therefore one partition per core instead of Spark's 200.
    """
    session = spark.newSession()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (defaults | shuffle_conf).items():
        session.conf.set(key, value)
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or key.startswith(
            "spark.sql.streaming.stateStore."
        ):
            session.conf.set(key, value)
    return session

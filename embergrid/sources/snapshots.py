"""Versioned Parquet tables with atomic commits.

Each version is written to its own folder and then committed by renaming a small manifest into
place, so a job that fails at any point leaves the previous snapshot intact. A table may be split
into partitions (*parts*); the manifest references earlier folders for unchanged partitions.
"""

import json
import uuid
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from embergrid.sources.filesystem import Location

_PARTITION_COLUMN = "snapshot_part"


@dataclass(frozen=True)
class Snapshot:
    """One version of a store: its tables and the commit metadata in ``notes``.

    ``folders`` maps each table's partitions to their data folders under the store's ``path``.
    """

    spark: SparkSession
    path: str
    version: int
    schemas: dict[str, dict]
    folders: dict[str, dict[str, str]]
    notes: dict[str, Any]

    def table(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a whole table, or only the given partitions, skipping any that do not exist."""
        folders = self.folders[name]
        selected = folders.keys() if partitions is None else folders.keys() & partitions
        reader = self.spark.read.schema(StructType.fromJson(self.schemas[name]))
        return reader.parquet(
            *(f"{self.path}/data/{folders[partition]}" for partition in selected)
        )


class SnapshotStore:
    """A store of snapshots under one folder, supporting concurrent readers and a single writer.

    If ``keep`` is set, the writer deletes data it wrote once none of its last ``keep`` snapshots
    references it. Data from earlier writers is left to the storage system's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError(f"At least one snapshot must be kept, not {keep}")
        self._spark = spark
        self._path = path
        self._manifests = Location(spark, f"{path}/manifests")
        self._kept: deque[Snapshot] = deque(maxlen=keep)
        self._written: set[str] = set()

    def latest(self) -> Snapshot | None:
        """Return the latest snapshot, or None if none has been published."""
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        if not manifest_names:
            return None
        manifest = json.loads((self._manifests / manifest_names[-1]).read_text())
        return Snapshot(self._spark, self._path, **manifest)

    def current(self) -> Snapshot:
        """Return the latest snapshot, or raise FileNotFoundError if none has been published."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been published in {self._path}")
        return snapshot

    def publish(
        self,
        tables: dict[str, DataFrame],
        after: Snapshot | None,
        part: Column | None = None,
        **notes: Any,
    ) -> Snapshot:
        """Commit ``tables`` as the version following ``after``, failing if that version exists.

        ``part`` gives each row's partition value (letters, digits and dashes only). If it is set,
        only partitions with new rows are overwritten; the rest are carried over from ``after``.
        """
        version = after.version + 1 if after else 0
        snapshot_id = f"{version:012d}-{uuid.uuid4().hex}"
        folders = {}
        for table, frame in tables.items():
            previous_folders = (
                after.folders.get(table, {}) if after and part is not None else {}
            )
            folders[table] = previous_folders | self._write(
                frame, f"{snapshot_id}/{table}", part
            )
        schemas = {table: frame.schema.jsonValue() for table, frame in tables.items()}
        manifest = {
            "version": version,
            "schemas": schemas,
            "folders": folders,
            "notes": notes,
        }
        staged_manifest = self._manifests / f"{snapshot_id}.draft"
        staged_manifest.write_text(json.dumps(manifest))
        staged_manifest.rename(self._manifests / f"{version:012d}.json")

        snapshot = Snapshot(self._spark, self._path, **manifest)
        if self._kept.maxlen:
            self._kept.append(snapshot)
            self._written.add(snapshot_id)
            self._expire()
        return snapshot

    def _write(
        self, frame: DataFrame, folder: str, part: Column | None
    ) -> dict[str, str]:
        path = f"{self._path}/data/{folder}"
        if part is None:
            frame.write.parquet(path)
            return {"": folder}
        frame.withColumn(_PARTITION_COLUMN, part).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        entries = (
            entry.partition("=") for entry in Location(self._spark, path).names()
        )
        return {
            value: f"{folder}/{key}={value}"
            for key, _, value in entries
            if key == _PARTITION_COLUMN
        }

    def _expire(self) -> None:
        referenced_ids = {
            folder.partition("/")[0]
            for snapshot in self._kept
            for partition_folders in snapshot.folders.values()
            for folder in partition_folders.values()
        }
        for snapshot_id in self._written - referenced_ids:
            Location(self._spark, f"{self._path}/data/{snapshot_id}").remove()
        self._written &= referenced_ids

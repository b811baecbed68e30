"""Intermediate results kept in shared cluster storage, where they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from embergrid.functions.formats import quoted
from embergrid.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Measured(NamedTuple):
    """A DataFrame with upper bounds on its row count and size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def derive(self, frame: DataFrame) -> "Measured":
        """Reuse these bounds for ``frame``, which must not have more rows or much wider rows."""
        return Measured(frame, self.rows, self.bytes)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The application's checkpoint folder, below the one named in ``spark.checkpoint.dir``.

    Only a local session may leave that setting out. It then gets a temporary folder, which lasts
    until the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            folder = f"file://{tempfile.mkdtemp(prefix='embergrid-')}"
            Location(spark, folder).remove_at_exit()
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted on application exit."""
    folder = Location(
        spark, f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return str(folder)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage.

    The files are deleted on application exit, or as soon as they are no longer referenced if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is enabled.
    """
    get_checkpoint_folder(frame.sparkSession)
    checkpointed = frame.checkpoint()
    checkpoint_path = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    Location(frame.sparkSession, checkpoint_path).remove_at_exit()
    return checkpointed


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context. Lost blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Return a column estimating the bytes each row of ``frame`` occupies in a hash table."""
    size_exprs = (
        _value_bytes_sql(quoted(field.name), field.dataType) for field in frame.schema
    )
    return F.expr(" + ".join(["16L", *size_exprs]))


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        size_exprs = (
            _value_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *size_exprs])
    if isinstance(data_type, (ArrayType, MapType)):
        return _value_bytes_sql(f"to_json({expr})", StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    return "8"


def measured(frame: DataFrame) -> Measured:
    """Checkpoint and measure ``frame`` so that callers can choose a plan from its actual size."""
    checkpointed = checkpoint(frame)
    row_count, size_bytes = checkpointed.agg(
        count("*"), F.sum(estimate_row_bytes(checkpointed))
    ).first()
    return Measured(checkpointed, row_count, size_bytes or 0)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

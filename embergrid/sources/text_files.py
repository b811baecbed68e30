"""Readers and writers for headerless text files: trip and zone inputs, and CSV results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    monotonically_increasing_id,
    substring_index,
    trim,
)

from embergrid.operators.ordering import with_position
from embergrid.sources.scratch import measured

# Fields of a trip line, in order. Missing trailing fields are null; extra fields are dropped.
TRIP_FIELDS = (
    "vendor",
    "pickup_time",
    "dropoff_time",
    "passengers",
    "distance",
    "pickup_point",
    "dropoff_point",
    "payment",
    "fare",
    "remark",
)
TRIP_SCHEMA = ", ".join(f"{field} string" for field in TRIP_FIELDS)
LINE_SCHEMA = "line string"

# Even PERMISSIVE mode fails on more than maxColumns fields, which a long remark can produce.
_TRIP_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "mode": "PERMISSIVE",
    "maxColumns": "1000000",
}
_RESULT_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Empty marker file that Spark adds to an output folder once the write completes.
SUCCESS_MARKER = "_SUCCESS"


def read_trips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read ``;``-delimited trip files into the string columns :data:`TRIP_FIELDS`."""
    return spark.read.schema(TRIP_SCHEMA).options(**_TRIP_CSV_OPTIONS).csv(path)


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read trip files without parsing, returning ``file_name`` and the raw ``line``."""
    lines = spark.read.schema(LINE_SCHEMA).text(path)
    return lines.select(col("_metadata.file_name").alias("file_name"), "line")


def split_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse the raw ``line`` into additional :data:`TRIP_FIELDS` columns, dropping blank lines.

    Use this instead of :func:`read_trips` when a job needs the raw line, e.g. to quarantine it.
    """
    fields = from_csv("line", TRIP_SCHEMA, _TRIP_CSV_OPTIONS)
    return lines.filter(trim("line") != "").select("*", inline(array(fields)))


def read_zones(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read zone files with one ``rectangle`` per line, ignoring anything after the first tab."""
    lines = spark.read.schema(LINE_SCHEMA).text(path).filter(trim("line") != "")
    return lines.select(substring_index("line", "\t", 1).alias("rectangle"))


def write_result(result: DataFrame, path: str) -> None:
    """Overwrite a folder with headerless CSV, preserving whitespace in strings.

    Sort order is preserved when the part files are read in file name order.
    """
    (
        result.write.mode("overwrite")
        .options(**_RESULT_CSV_OPTIONS)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .csv(path)
    )


def write_results(results: DataFrame, path: str, by: str, order: str) -> None:
    """Write one sorted CSV file per ``<by>=<value>`` partition, using dynamic overwrite."""
    (
        results.repartition(by)
        .sortWithinPartitions(by, order)
        .write.mode("overwrite")
        .options(**_RESULT_CSV_OPTIONS, partitionOverwriteMode="dynamic")
        .partitionBy(by)
        .csv(path)
    )


def read_result(
    spark: SparkSession, path: str | list[str], schema: str, multiline: bool = False
) -> DataFrame:
    """Read the output of :func:`write_result` in no particular order, failing on malformed rows.

    Values with line breaks require ``multiline``, which limits each file to a single read task.
    """
    options = _RESULT_CSV_OPTIONS | {
        "mode": "FAILFAST",
        "multiLine": multiline,
        "lineSep": "\n",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_numbered_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a result in line order, adding a ``line_no`` that runs across all part files."""
    result = read_result(spark, path, schema)
    position_columns = {
        "_file": col("_metadata.file_name"),
        "_split": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    checkpointed = measured(result.withColumns(position_columns))
    order = [col(name) for name in position_columns]
    numbered = with_position(
        checkpointed.frame, order, "line_no", max_rows=checkpointed.rows
    )
    return numbered.select("line_no", *result.columns).orderBy("line_no")

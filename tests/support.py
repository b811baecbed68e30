"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from embergrid.sources.scratch import create_local_dataframe
from embergrid.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_parquet(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write row tuples to a Parquet file using the schema of the given library table."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_parquet(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def create_points_df(spark, positions: Iterable[Sequence[float]]):
    """Create a DataFrame of points with a sequential ``id`` starting at 0."""
    rows = [(i, float(lon), float(lat)) for i, (lon, lat) in enumerate(positions)]
    return create_local_dataframe(spark, rows, "id bigint, lon double, lat double")


def create_boxes_df(spark, boxes: Iterable[Sequence[float]]):
    """Create a DataFrame of rectangles with a sequential ``name`` starting at 0."""
    rows = [(i, *map(float, box)) for i, box in enumerate(boxes)]
    schema = "name bigint, xmin double, ymin double, xmax double, ymax double"
    return create_local_dataframe(spark, rows, schema)


def create_texts_df(spark, column: str, texts: Iterable[str | None]):
    return create_local_dataframe(
        spark, [(text,) for text in texts], f"{column} string"
    )


def create_trips_df(spark, trips: Iterable[dict]):
    """Create a DataFrame of trips with ``trip_id`` numbered from 0. Omitted fields are null."""
    column_names = [column.split()[0] for column in SCHEMAS["trips"].split(", ")]
    rows = [(i, *map(trip.get, column_names[1:])) for i, trip in enumerate(trips)]
    return create_local_dataframe(spark, rows, SCHEMAS["trips"])


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read_output_lines(output_dir) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def get_final_plan(df) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan_lines, skipped_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if skipped_depth is not None and depth <= skipped_depth:
            skipped_depth = None
        if skipped_depth is None and "== Initial Plan ==" in line:
            skipped_depth = depth
        if skipped_depth is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two results match, ignoring row order and small floating-point differences."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted

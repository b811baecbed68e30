"""Helpers and small synthetic corpora for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
from pyspark.sql.functions import lit

from embergrid.llm.tables import SCHEMAS
from embergrid.sources.scratch import create_local_dataframe

# Null, empty, blank, unusual and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "ÄÖÜ İ ß   日本語 😀́ ▁ \U0010ffff",
    "a" * 20_000,
    " ".join(f"w{number}" for number in range(60_000)),
    "line\n" * 5_000,
]

# Names that collide with the operators' internal columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "digest",
    "count",
    "key",
    "run",
    "blocks",
    "_salt",
    "Label",
    "a.b c`",
]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [f"w{rng.randrange(50_000)}" for _ in range(num_words)]


def documents(spark, rows: Iterable[Sequence]):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, with a null ``lang``."""
    return create_local_dataframe(
        spark, list(rows), "doc_id bigint, text string, lang string"
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def are_conflicting_columns_preserved(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.execute(query).fetchall()


def precision_and_recall(
    predicted: Sequence[int], labels: Sequence[int]
) -> tuple[float, float]:
    true_positives = np.dot(predicted, labels)
    return true_positives / sum(predicted), true_positives / sum(labels)

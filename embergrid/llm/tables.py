"""Schemas and a reader for a corpus's Parquet tables, which are stored in a single directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the file or directory ``<data_dir>/<name>.parquet``, keeping any extra columns."""
    if name not in SCHEMAS:
        raise ValueError(f"A corpus has the tables {sorted(SCHEMAS)}, not {name!r}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

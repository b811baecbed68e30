"""Predefined corpus reports. Each takes a Spark session and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from embergrid.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    pieces,
    quality,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from embergrid.llm.frames import null_to_empty
from embergrid.llm.parity_sketch import Similarity
from embergrid.llm.piece_vocabulary import load_vocabulary
from embergrid.llm.tables import read_table
from embergrid.llm.training import held_out
from embergrid.sources.scratch import create_scratch_folder

SHARDS = 8
NEAR_DUPLICATE_SIMILARITY = Similarity(words=4, percent=85)
# Each rule is (verdict, host, path).
URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the main text of every page, removing menus, adverts, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    classifier = html_extraction.default_block_classifier(spark)
    extracted = html_extraction.extract_main_text(pages, classifier)
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents into connected components at 85% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.near_duplicate_groups(docs, NEAR_DUPLICATE_SIMILARITY)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists each document's shard and slot with eight shards, and its shard after adding a ninth.

    ``law`` is always ``key``: placement depends only on the id and the shard count. The ninth shard
    starts a third region, so rows move only to that shard. ``size`` includes a terminator byte.
    """
    text_bytes = null_to_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(
        "doc_id", sharding.build_uniform_layout(SHARDS + 1)
    )
    sharded = sharding.assign_shards(docs, sharding.build_uniform_layout(SHARDS))
    return sharded.withColumn("grown_shard", shard_after_resize)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document with its n-best segmentations and verifies the decode round trip."""
    docs = read_table(spark, data_dir, "documents")
    n_pieces = size("ids").cast("long").alias("n_pieces")
    encoded = pieces.encode(docs, load_vocabulary(), verify=True)
    return encoded.select(
        "doc_id", "ids", n_pieces, "score", "alternatives", "round_trip"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives, normalises the archives, and lists the indexed records."""
    scratch_dir = create_scratch_folder(spark, "archives")
    raw_dir = f"{scratch_dir}/whole"
    indexed_dir = f"{scratch_dir}/indexed"
    warc.write_archives(read_table(spark, data_dir, "pages"), raw_dir)
    warc.normalise_archives(spark, raw_dir, indexed_dir)
    records = warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir)
    return warc.describe_captured_pages(records).drop("url", "html")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for quality, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_training_labels(spark, data_dir))
    return quality.score_quality(docs, model).select(
        _prediction_columns(quality.MIN_QUALITY)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity, using a model trained without the held-out labels.

    ``predicted`` uses a fixed threshold of 0.5, while ``rejected`` uses the per-language threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(docs.select("doc_id", "lang", "text"), model)
    return scored.select(
        *_prediction_columns(toxicity.DEFAULT_THRESHOLD), "threshold", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies :data:`URL_RULES` to every page URL. URLs that match no rule are allowed."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        urls, url_filter.create_rule_table(spark, URL_RULES)
    ).drop("url")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), held_out().alias("held_out"), col("score"), predicted]

"""Preprocessing pipeline that converts raw documents into token IDs for training.

The stages run in order: toxicity filtering, quality filtering, near-duplicate removal, benchmark
decontamination and tokenization. Each stage takes the Spark session, the previous stage's output,
and the corpus table directory, from which it reads any labelled examples or benchmark data that
it needs.

Filter stages preserve the input schema. The quality stage drops null, empty and blank texts, and
duplicate rows are reduced to a single row.
"""

from pyspark.sql import DataFrame, SparkSession

from embergrid.llm import decontamination, jaccard_join, pieces, quality, toxicity
from embergrid.llm.parity_sketch import Similarity
from embergrid.llm.piece_vocabulary import load_vocabulary
from embergrid.llm.queries import read_training_labels
from embergrid.llm.tables import read_table
from embergrid.sources.scratch import create_scratch_folder

NEAR_DUPLICATES = Similarity(words=5, percent=80)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    training_docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(training_docs, read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with too small a fraction of their text in high-quality lines."""
    training_docs = read_table(spark, sf_dir, "documents")
    model = quality.fit_quality(training_docs, read_training_labels(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs, NEAR_DUPLICATES)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and next-best segmentations."""
    return pieces.encode(docs, load_vocabulary()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

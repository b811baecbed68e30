"""Shared classifier training utilities: the held-out split, bounded sampling and an optimiser."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, xxhash64

from embergrid.llm.frames import skew_safe_join
from embergrid.sources.scratch import checkpoint

FOLDS = 5


def held_out(id_column: str = "doc_id") -> Column:
    """Returns whether a document is in the held-out test fold, one of five hash-based folds."""
    return crc32(col(id_column).cast("string")) % FOLDS == 0


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Returns ``doc_id`` and ``label`` (0 or 1) for documents without conflicting labels."""
    return (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits for a training sample: documents per label and total bytes of text."""

    rows_per_label: int = 6_000
    total_bytes: int = 40 * 2**20

    @property
    def bytes_per_text(self) -> int:
        """Maximum text size. Longer texts are excluded, since a few would fill the sample."""
        return self.total_bytes // 32


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collects a sample of distinct, non-empty, untruncated texts and their labels to the driver.

    The sample is deterministic and independent of partitioning.
    """
    labels = get_consistent_labels(labels, label_column).withColumn(
        "draw", xxhash64("doc_id")
    )
    negative, positive = (
        labels.filter(col("label") == label)
        .orderBy("draw")
        .limit(limits.rows_per_label)
        for label in (0, 1)
    )
    candidates = checkpoint(
        skew_safe_join(
            docs.select("doc_id", "text"), negative.union(positive), ["doc_id"]
        )
        .filter(octet_length("text").between(1, limits.bytes_per_text))
        .groupBy("label", "text")
        .agg(F.min("draw").alias("draw"))
    )
    sizes = (
        candidates.groupBy("draw", "label").agg(F.sum(octet_length("text"))).collect()
    )
    remaining_bytes = [limits.total_bytes // 2] * 2
    hash_cutoffs = [None, None]
    for id_hash, label, size in sorted(sizes):
        remaining_bytes[label] -= size
        if remaining_bytes[label] >= 0:
            hash_cutoffs[label] = id_hash
    within_budget = col("draw") <= lit(hash_cutoffs).cast("array<long>")[col("label")]
    sort_keys = [(name, "ascending") for name in ("label", "draw", "text")]
    sample = candidates.filter(within_budget).toArrow().sort_by(sort_keys)
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._rate, self._steps = learning_rate, 0

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)

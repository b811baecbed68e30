"""Scores documents for toxicity with a text CNN, and filters them with per-language thresholds.

The score depends only on the text. The language only selects the threshold, since the model is
less confident in languages with few training examples.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from embergrid.llm.batches import sliced_udf
from embergrid.llm.frames import (
    skew_safe_join,
    pack_rows,
    split_by_bloom_filter,
    unpack_rows,
)
from embergrid.llm.text_cnn import TextCnn, train
from embergrid.llm.training import (
    SampleLimits,
    collect_labelled_sample,
    get_consistent_labels,
)
from embergrid.operators.joins import salted_join
from embergrid.sources.scratch import checkpoint, measured

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are the multiples of 1 / _THRESHOLD_STEPS between 0 and 1.
_THRESHOLD_STEPS = 50
# Regularisation: each unit of shift from the default threshold must avoid this many errors, so a
# few labels move the threshold only slightly.
_MIN_GAIN_PER_THRESHOLD_SHIFT = 8
_SLICE_BYTES = 2**17


class ToxicityFilter(NamedTuple):
    """A trained network and its calibrated table of ``lang`` and ``threshold``."""

    network: TextCnn
    thresholds: DataFrame


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityFilter:
    """Trains a toxicity filter on the documents with a ``toxic`` label of 0 or 1.

    The network is fitted on a sample within ``limits``; the thresholds use all labelled documents.
    Null and conflicting labels are ignored. With no labels, the filter rejects nothing.
    """
    network = train(*collect_labelled_sample(docs, labels, "toxic", limits), seed)
    valid_labels = measured(get_consistent_labels(labels, "toxic"))
    # Score before joining to the labels so that text is never shuffled, whatever the label count.
    candidates, _ = split_by_bloom_filter(
        docs.select("doc_id", "lang", "text"), valid_labels, ["doc_id"]
    )
    scores = checkpoint(
        candidates.select(
            "doc_id", "lang", _predict_toxicity(network, "text").alias("score")
        )
    )
    thresholds = calibrate_thresholds(
        salted_join(scores, valid_labels.frame, ["doc_id"])
    )
    return ToxicityFilter(network, checkpoint(thresholds))


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Finds the ``threshold`` on ``score`` that best predicts ``label`` for each ``lang``."""
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("reached")
    is_misclassified = (col("reached") >= col("step")) != (col("label") == 1)
    threshold = col("step") / _THRESHOLD_STEPS
    cost = col("errors") + _MIN_GAIN_PER_THRESHOLD_SHIFT * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    return (
        scored.filter(col("lang").isNotNull())
        .groupBy("lang", "label", score_bin)
        .count()
        .withColumn("step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1))))
        .groupBy("lang", "step")
        .agg(F.sum(when(is_misclassified, col("count")).otherwise(0)).alias("errors"))
        .groupBy("lang")
        .agg(min_by(threshold, struct(cost, "step")).alias("threshold"))
    )


def score_toxicity(docs: DataFrame, model: ToxicityFilter) -> DataFrame:
    """Adds a ``score`` from 0 to 1, the ``threshold`` for the row's ``lang``, and ``rejected``.

    A row is rejected when its score is at least the threshold. An unknown or null language uses
    :data:`DEFAULT_THRESHOLD`. A null or empty text scores 0.
    """
    scored = _with_score_and_threshold(docs, model)
    score = col("score")
    threshold = col("threshold")
    return unpack_rows(
        scored, score=score, threshold=threshold, rejected=score >= threshold
    )


def drop_toxic(docs: DataFrame, model: ToxicityFilter) -> DataFrame:
    """Returns the rows that :func:`score_toxicity` does not reject."""
    return unpack_rows(
        _with_score_and_threshold(docs, model).filter("score < threshold")
    )


def _with_score_and_threshold(docs: DataFrame, model: ToxicityFilter) -> DataFrame:
    with_thresholds = skew_safe_join(
        pack_rows(docs, lang=col("lang")), model.thresholds, ["lang"], "left"
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return with_thresholds.withColumns(
        {"score": _predict_toxicity(model.network, "row.text"), "threshold": threshold}
    )


def _predict_toxicity(network: TextCnn, text_column: str) -> Column:
    """Returns the toxicity score of ``text_column``.

    Spark broadcasts the network with the UDF. It is 16 MB regardless of the training set size.
    """

    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts))

    probability = sliced_udf(toxicity, "double", _SLICE_BYTES)(text_column)
    return when(col(text_column) != "", probability).otherwise(0.0)

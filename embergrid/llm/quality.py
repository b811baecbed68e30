"""Scores documents by the fraction of their text that is in high-quality lines."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from embergrid.llm.batches import list_array, sliced_udf
from embergrid.llm.line_crf import LineCrf, document_scores, train
from embergrid.llm.line_features import extract_line_features
from embergrid.llm.training import SampleLimits, collect_labelled_sample

MIN_QUALITY = 0.3
# A small sample is enough because the CRF has fewer than 50 weights.
SAMPLE_LIMITS = SampleLimits(rows_per_label=1_000, total_bytes=8 * 2**20)


def fit_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SAMPLE_LIMITS
) -> LineCrf:
    """Trains a line CRF on documents with a ``quality`` label of 0 or 1, sampled within ``limits``.

    Null and conflicting labels are ignored. With no labels, every text containing a word passes.
    """
    return train(*collect_labelled_sample(docs, labels, "quality", limits))


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Adds per-line quality probabilities, ``line_scores``, and their length-weighted mean, ``score``.

    Blank lines are skipped. A null, empty or blank text has no lines and scores 0.
    """
    prediction = _predict_quality(model)
    return docs.withColumns(
        {name: prediction[name] for name in ("score", "line_scores")}
    )


def drop_low_quality(
    docs: DataFrame, model: LineCrf, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Returns the rows that score at least ``min_score``. Texts without words are dropped."""
    return docs.filter(_predict_quality(model)["score"] >= min_score)


def _predict_quality(model: LineCrf) -> Column:
    def quality(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        probabilities = model.line_probabilities(lines)
        columns = [
            document_scores(lines, probabilities),
            list_array(probabilities, lines.bounds),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "line_scores"])

    return sliced_udf(quality, "score double, line_scores array<double>")("text")

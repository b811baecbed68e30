"""Tests for the quality conditional random field against brute force and on held-out documents."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from embergrid.llm import line_crf, quality, queries
from embergrid.llm.line_features import LineFeatures, extract_line_features
from embergrid.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    precision_and_recall,
    with_conflicting_columns,
)

BOUNDS = np.array([0, 1, 1, 7, 10, 10])


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    return quality.fit_quality(docs_df, queries.read_training_labels(spark, medium_dir))


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force(coupling):
    emissions = np.random.default_rng(1).normal(0, 2, BOUNDS[-1])
    expected = []
    for chain in filter(len, np.split(emissions, BOUNDS)):
        label_sequences = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            label_sequences @ chain
            + coupling * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        expected.extend(weights @ label_sequences / weights.sum())
    actual = line_crf.compute_marginals(
        emissions[:, None], np.array([coupling]), BOUNDS
    )
    assert actual[:, 0] == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    lines = LineFeatures(np.empty((10, 0)), rng.integers(1, 90, 10), np.unique(BOUNDS))
    labels = np.array([1, 0, 1])
    params = rng.normal(0, 1, 11)

    def compute_loss(values):
        marginals = line_crf.compute_marginals(
            values[:-1, None], values[-1:], lines.bounds
        )[:, 0]
        return -np.log(
            np.abs(1 - labels - line_crf.document_scores(lines, marginals))
        ).mean()

    numerical_grads = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(11)
    ]
    analytic_grads = np.append(
        *line_crf.compute_gradients(lines, params[:-1], params[-1], labels)
    )
    assert analytic_grads == pytest.approx(numerical_grads, abs=1e-5)


def test_line_features_are_independent_of_batching():
    texts = ["a b a b\n\n  A b!\r\n", "b a b", *EDGE_CASE_TEXTS, "b\nb"]
    batched = extract_line_features(pa.array(texts))
    unbatched = [extract_line_features(pa.array([text], pa.string())) for text in texts]
    assert np.array_equal(
        batched.features, np.concatenate([lines.features for lines in unbatched])
    )
    assert batched.lengths[:3].tolist() == [7, 4, 5]
    assert batched.bounds[:4].tolist() == [0, 2, 3, 3]


def test_detects_held_out_low_quality_documents(spark, large_dir):
    scored_df = queries.quality_scores(spark, large_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id").collect()
    metrics = precision_and_recall(
        [1 - r.predicted for r in rows], [1 - r.quality for r in rows]
    )
    assert min(metrics) >= 0.97


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    # Synthetic lines; the middle one is deliberately low quality.
    lines = [
        "It is late, and the cabs at the rank by the old station wait in a row for the last train.",
        " ".join(["BUY!!", "NOW!!"] * 30),
        "Most of the cabbies have been there since midnight, and some of them are asleep.",
    ]
    [row] = quality.score_quality(
        documents(spark, [(1, "\n\n".join(lines))]), model
    ).collect()
    assert np.round(row.line_scores).tolist() == [1, 0, 1]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_scores_edge_case_rows_and_drops_texts_without_words(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "The cab is at the rank.")] * 2
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", lit("old")
    )
    scored_rows = quality.score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows) and are_conflicting_columns_preserved(
        scored_rows
    )
    assert (
        all(0 <= row.score <= 1 for row in scored_rows)
        and [r.score for r in scored_rows[:3]] == [0] * 3
    )

    retained_rows = quality.drop_low_quality(docs_df, model).collect()
    assert [row.text for row in retained_rows] == [
        r.text for r in scored_rows if r.score >= quality.MIN_QUALITY
    ]
    assert {row.score for row in retained_rows} == {"old"}


def test_model_fitted_without_labels_keeps_every_text_with_words(spark, small_dir):
    docs_df = documents(spark, [(1, "$$$ $$$"), (2, " ")])
    untrained_model = quality.fit_quality(
        docs_df, read_table(spark, small_dir, "labels").limit(0)
    )
    assert [
        row.doc_id
        for row in quality.drop_low_quality(docs_df, untrained_model).collect()
    ] == [1]

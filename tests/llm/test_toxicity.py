"""Tests for the CNN toxicity classifier: numerics, threshold calibration and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from embergrid.llm import queries, text_cnn, toxicity
from embergrid.llm.tables import read_table
from embergrid.llm.training import SampleLimits, collect_labelled_sample
from embergrid.sources.scratch import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    precision_and_recall,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Synthetic test sentences.
POLITE = "It is the one that was for this. "
RUDE = "It is the stupid idiot, the worthless moron. "


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    return toxicity.fit_toxicity(
        docs_df, queries.read_training_labels(spark, medium_dir)
    )


def test_k_max_pool_keeps_top_distinct_activations_per_text():
    activations = np.array([[1.0, 5, 5, 2, 0, 7, 7]])
    maxima = text_cnn.k_max_pool(activations, np.array([0, 5, 7]))
    assert maxima[:, 0].T.tolist() == [[5, 2, 1], [7, -np.inf, -np.inf]]


def test_score_is_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = [POLITE * 3 + RUDE, "", "idiot", RUDE + POLITE]
    unbatched_scores = [
        model.network.probabilities(pa.array([text]))[0] for text in texts
    ]
    monkeypatch.setattr(text_cnn, "STRETCH_WORDS", 5)
    assert model.network.probabilities(pa.array(texts)) == pytest.approx(
        unbatched_scores, rel=1e-4
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = text_cnn.train(pa.array([], pa.string()), np.array([]))
    network = replace(network, kernels=network.kernels.astype(float))
    embeddings = rng.normal(0, 1, (22, text_cnn.DIMENSIONS))
    bounds = np.array([0, 8, 20])
    labels = np.array([1, 0])

    def estimate_derivative(values, direction):
        losses = []
        for step in (1e-6, -2e-6):
            values += step * direction
            _, probabilities = network.output(
                text_cnn.k_max_pool(network.convolve(embeddings), bounds)
            )
            losses.append(-np.log(np.abs(1 - labels - probabilities)).mean())
        values += 1e-6 * direction
        return (losses[0] - losses[1]) / 2e-6

    dense_grads, sparse_indices, sparse_grads = text_cnn.compute_gradients(
        network, embeddings, bounds, labels
    )
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, sparse_indices, sparse_grads)
    params = [
        network.kernels,
        network.biases,
        network.weights,
        network.intercept,
        embeddings,
    ]
    for values, gradient in zip(params, [*dense_grads, embedding_grads], strict=True):
        direction = rng.normal(0, 1, values.shape) * (values != 0)
        assert estimate_derivative(values, direction) == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )


def test_detects_held_out_toxic_documents(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id").collect()
    for prediction_col in ("predicted", "rejected"):
        metrics = precision_and_recall(
            [int(r[prediction_col]) for r in rows], [r.toxic for r in rows]
        )
        assert min(metrics) >= 0.88


def test_calibration_adjusts_thresholds_only_for_languages_with_enough_labels(spark):
    rows = [("timid", 1, 0.25), ("timid", 0, 0.11)] * 30 + [("rare", 1, 0.25)]
    rows += [("eager", 1, 0.95), ("eager", 0, 0.75), (None, 1, 0.1)] * 30
    scored_df = create_local_dataframe(
        spark, rows, "lang string, label int, score double"
    )
    assert dict(collect_rows(toxicity.calibrate_thresholds(scored_df))) == {
        "timid": 0.24,
        "rare": 0.5,
        "eager": 0.76,
    }


def test_thresholds_are_calibrated_on_exactly_the_labelled_documents(
    spark, model, medium_dir
):
    labels_df = queries.read_training_labels(spark, medium_dir).selectExpr(
        "doc_id", "toxic AS label"
    )
    labelled_df = read_table(spark, medium_dir, "documents").join(labels_df, "doc_id")
    expected_df = toxicity.calibrate_thresholds(
        toxicity.score_toxicity(labelled_df, model)
    )
    assert dict(collect_rows(model.thresholds)) == dict(collect_rows(expected_df))


def test_language_affects_threshold_but_not_score(spark, model):
    thresholds_df = create_local_dataframe(
        spark, [("strict", 0.0)], "lang string, threshold double"
    )
    rows = [
        (doc_id, POLITE, lang)
        for doc_id, lang in enumerate(["strict", "unknown", None])
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, rows), model._replace(thresholds=thresholds_df)
    )
    rows = sorted(scored_df.collect())
    assert [row.score for row in rows] == pytest.approx([rows[0].score] * 3)
    assert [row[-2:] for row in rows] == [(0, True), (0.5, False), (0.5, False)]


def test_drops_long_text_with_trailing_insult_and_keeps_edge_case_rows(spark, model):
    clean_texts = [*EDGE_CASE_TEXTS[:7], POLITE * 20_000] * 2
    docs_df = documents(
        spark, [(None, text) for text in [*clean_texts, RUDE, POLITE * 20_000 + RUDE]]
    )
    docs_df = with_conflicting_columns(docs_df).withColumn("score", lit("old"))
    retained_df = toxicity.drop_toxic(docs_df, model)
    rows = retained_df.collect()
    assert retained_df.columns == docs_df.columns and are_conflicting_columns_preserved(
        rows
    )
    assert [(row.text, row.score) for row in rows] == [
        (text, "old") for text in clean_texts
    ]


def test_sample_is_bounded_deterministic_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    docs_df = documents(
        spark, enumerate([*(f"{doc_id:010}" for doc_id in range(200)), "x" * 99, None])
    )
    label_rows = [(doc_id, int(doc_id < 10)) for doc_id in range(202)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    labels_df = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    limits = SampleLimits(rows_per_label=100, total_bytes=1000)
    texts, sampled_labels = collect_labelled_sample(docs_df, labels_df, "toxic", limits)
    assert np.bincount(sampled_labels).tolist() == [50, 9]
    assert sorted(map(int, texts[50:].to_pylist())) == list(range(1, 10))
    assert (
        collect_labelled_sample(
            docs_df.repartition(3), labels_df.repartition(2), "toxic", limits
        )[0]
        == texts
    )

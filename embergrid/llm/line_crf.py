"""A linear-chain conditional random field that labels lines good or bad (Lafferty et al., 2001).

The score of a label sequence is the weighted sum of the good lines' features, plus ``coupling`` for
each pair of adjacent lines with the same label. A document's quality score is the expected fraction
of its bytes in good lines. Labels are only available per document, so the CRF is trained on that
score: a bad document may still contain good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from embergrid.llm.batches import (
    counts_to_offsets,
    parent_indices,
    reduce_lists,
    iter_slices,
)
from embergrid.llm.line_features import LineFeatures, extract_line_features
from embergrid.llm.training import Adam, sigmoid

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.1
# Weight decay for the current, previous and next line's features. Lines in a training document are
# highly correlated, so without stronger regularisation one bad line would penalise its neighbours.
_WEIGHT_DECAYS = (1e-3, 0.1, 0.1)
# An untrained model classifies lines as good.
_PRIOR_LOG_ODDS = 2.0
_FINITE_DIFFERENCE_STEP = 1e-5


@dataclass(frozen=True)
class LineCrf:
    weights: np.ndarray
    intercept: float
    coupling: float

    def line_probabilities(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        unary_scores = (lines.features * self.weights).sum(axis=1) + self.intercept
        return compute_marginals(
            unary_scores[:, None], np.array([self.coupling]), lines.bounds
        )[:, 0]


def document_scores(lines: LineFeatures, probabilities: np.ndarray) -> np.ndarray:
    """Return each document's length-weighted mean line probability, or 0 if it has no lines."""
    total_lengths = reduce_lists(np.add, lines.lengths, lines.bounds).clip(min=1)
    return (
        reduce_lists(np.add, lines.lengths * probabilities, lines.bounds)
        / total_lengths
    )


def compute_marginals(
    unary_scores: np.ndarray, couplings: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Run forward-backward on all chains at once, with one ``unary_scores`` column per coupling.

    Labels are binary, so each message is a single log-odds value.
    """
    n_lines = len(unary_scores)
    lengths = np.diff(offsets)
    # The backward pass is a forward pass over the reversed chains.
    beliefs = np.concatenate([unary_scores, unary_scores[::-1]])
    longest_first = np.argsort(-lengths)
    chain_starts = np.column_stack([offsets[:-1], 2 * n_lines - offsets[1:]])[
        longest_first
    ].ravel()
    active_counts = 2 * np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    for step, n_active in enumerate(active_counts.tolist()):
        indices = chain_starts[:n_active] + step
        source_beliefs = beliefs[indices]
        beliefs[indices + 1] += np.logaddexp(
            source_beliefs + couplings, 0
        ) - np.logaddexp(source_beliefs, couplings)
    return sigmoid(beliefs[:n_lines] + beliefs[n_lines:][::-1] - unary_scores)


def compute_gradients(
    lines: LineFeatures, unary_scores: np.ndarray, coupling: float, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return gradients of the mean document log loss with respect to unary scores and coupling.

    The derivative of a document score with respect to a line's unary score is a covariance. By
    symmetry, perturbing all unary scores by the lines' length weights gives every such derivative
    in one extra pass (Domke, 2010).
    """
    doc_indices = parent_indices(lines.bounds)
    line_weights = (
        lines.lengths / reduce_lists(np.add, lines.lengths, lines.bounds)[doc_indices]
    )
    marginals, unary_perturbed, coupling_perturbed = compute_marginals(
        np.column_stack(
            [
                unary_scores,
                unary_scores + _FINITE_DIFFERENCE_STEP * line_weights,
                unary_scores,
            ]
        ),
        np.array([coupling, coupling, coupling + _FINITE_DIFFERENCE_STEP]),
        lines.bounds,
    ).T
    scores = document_scores(lines, marginals).clip(1e-4, 1 - 1e-4)
    score_grads = (scores - labels) / (
        scores * (1 - scores) * len(labels) * _FINITE_DIFFERENCE_STEP
    )
    return score_grads[doc_indices] * (
        unary_perturbed - marginals
    ), score_grads @ document_scores(lines, coupling_perturbed - marginals)


def train(texts: pa.Array, labels: np.ndarray) -> LineCrf:
    """Fit the weights and coupling. With no training data, every line is scored as likely good."""
    feature_batches = [
        extract_line_features(texts[batch_slice]) for batch_slice in iter_slices(texts)
    ]
    lines = LineFeatures(
        np.concatenate([batch.features for batch in feature_batches]),
        np.concatenate([batch.lengths for batch in feature_batches]),
        counts_to_offsets(
            np.concatenate([np.diff(batch.bounds) for batch in feature_batches])
        ),
    )
    weights = np.zeros(lines.features.shape[1])
    scalar_params = np.array([_PRIOR_LOG_ODDS, 1.0])
    if not len(lines.lengths):
        return LineCrf(weights, *scalar_params)

    center = lines.features.mean(axis=0)
    scale = lines.features.std(axis=0).clip(min=0.05)

    def build_unscaled_model() -> LineCrf:
        return LineCrf(
            weights / scale,
            scalar_params[0] - center @ (weights / scale),
            scalar_params[1],
        )

    decay = np.repeat(_WEIGHT_DECAYS, len(weights) // len(_WEIGHT_DECAYS))
    optimiser = Adam([weights, scalar_params], _LEARNING_RATE)
    for _ in range(_TRAINING_STEPS):
        model = build_unscaled_model()
        unary_scores = lines.features @ model.weights + model.intercept
        unary_grads, coupling_grad = compute_gradients(
            lines, unary_scores, model.coupling, labels
        )
        weight_grads = (
            unary_grads @ lines.features - unary_grads.sum() * center
        ) / scale
        optimiser.step(
            [
                weight_grads + decay * weights,
                np.array([unary_grads.sum(), coupling_grad]),
            ]
        )
    return build_unscaled_model()

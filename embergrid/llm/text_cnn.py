"""A convolutional text classifier in NumPy (Kim, 2014).

A word's embedding is the sum of hashed embeddings for the word and its stems. Unseen inflections
therefore share weights with known ones, and a single hash collision affects only part of a word's
embedding. Filters of several widths are convolved over the whole text, followed by k-max pooling
and a logistic output layer.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from embergrid.llm.batches import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
)
from embergrid.llm.training import Adam, sigmoid
from embergrid.llm.words import PUNCTUATION_TABLE, splitmix64, split_words

BUCKETS = 2**19
DIMENSIONS = 8
FILTER_WIDTHS = (1, 1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3)
# The k in k-max pooling. Keeping several distinct responses per filter lets evidence accumulate.
MAXIMA = 3
# Chunk size: the maximum number of words whose embeddings and responses are in memory at once.
STRETCH_WORDS = 2**16

_STEM_BYTES = (None, 4, 6)
_REACH = max(FILTER_WIDTHS)
# Responses within this tolerance are treated as the same words at different positions.
_ROUNDING = 1e-4
_STEPS = 300
_BATCH_TEXTS = 32
_RATE = 0.03
_EMBEDDING_RATE = 0.3
_DECAY = 1e-4
# Z-score: how many standard deviations a bucket's positive rate must be above the base rate.
_CERTAINTY = 3.0
# Distinct words sharing a stem all count towards it, capped so that no single text dominates.
_VOTES_PER_TEXT = 8
_FOLDS = 8


class Tokens(NamedTuple):
    """Hash bucket ids, with one row per stem length. Bucket 0 is the padding around each text."""

    buckets: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    words = split_words(texts, PUNCTUATION_TABLE)
    lengths = np.diff(words.bounds)
    offsets = counts_to_offsets(lengths + 2 * (_REACH - 1))
    positions = concat_ranges(offsets[:-1] + _REACH - 1, lengths)
    buckets = np.zeros((len(_STEM_BYTES), offsets[-1] + _REACH - 1), np.int64)
    for row, stem_bytes in enumerate(_STEM_BYTES):
        high_bits = splitmix64(words.hashes(stem_bytes) + np.uint64(row)) >> np.uint64(
            32
        )
        buckets[row][positions] = (high_bits.view(np.int64) * (BUCKETS - 1) >> 32) + 1
    return Tokens(buckets, offsets)


@dataclass(frozen=True)
class TextCnn:
    """A text CNN. ``kernels[j]`` applies at word offset ``j`` and is zero beyond a filter's width."""

    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Returns the probability of label 1 for each text. Long texts are pooled in chunks."""
        buckets, offsets = tokenize(texts)
        chunk_offsets = [*range(0, offsets[-1], STRETCH_WORDS), offsets[-1]]
        splits = np.union1d(offsets, chunk_offsets)
        maxima = []
        for start, stop in pairwise(chunk_offsets):
            responses = self.convolve(self.embed(buckets[:, start : stop + _REACH - 1]))
            maxima.append(
                k_max_pool(
                    responses, splits[(start <= splits) & (splits <= stop)] - start
                )
            )
        by_filter = (
            np.concatenate(maxima, axis=2)
            .transpose(1, 2, 0)
            .reshape(len(self.biases), -1)
        )
        return self.output(
            k_max_pool(by_filter, MAXIMA * np.searchsorted(splits, offsets))
        )[1]

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        vectors = self.embeddings.take(buckets[0], axis=0)
        for row in buckets[1:]:
            vectors += self.embeddings.take(row, axis=0)
        return vectors

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Returns the convolution responses, with one row per filter."""
        n_windows = len(vectors) - _REACH + 1
        responses = self.kernels[0] @ vectors[:n_windows].T
        for offset in range(1, _REACH):
            wider_filters = slice(
                np.searchsorted(FILTER_WIDTHS, offset, side="right"), None
            )
            responses[wider_filters] += (
                self.kernels[offset, wider_filters]
                @ vectors[offset : offset + n_windows].T
            )
        return responses

    def output(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Returns the ReLU activations of the pooled maxima, and the output probabilities."""
        activations = np.maximum(maxima + self.biases[:, None], 0)
        return activations, sigmoid(
            np.einsum("kf,kft->t", self.weights, activations) + self.intercept
        )


def k_max_pool(responses: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Returns the top-k distinct responses, indexed by (rank, filter, text) and padded with -inf."""
    maxima = np.empty((MAXIMA, len(responses), len(offsets) - 1), responses.dtype)
    lengths = np.diff(offsets)
    for filter_index, row in enumerate(responses):
        for rank in range(MAXIMA):
            if rank:
                upper_bound = np.repeat(
                    maxima[rank - 1, filter_index] - _ROUNDING, lengths
                )
                row = np.where(row < upper_bound, row, -np.inf)
            maxima[rank, filter_index] = np.maximum.reduceat(row, offsets[:-1])
    return maxima


def compute_gradients(
    model: TextCnn, vectors: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Computes the gradients of the mean log loss.

    Returns the gradients for the four dense parameter arrays, the positions in ``vectors`` that
    pooling selected, and the gradients at those positions.
    """
    responses = model.convolve(vectors)
    maxima = k_max_pool(responses, offsets)
    activations, probabilities = model.output(maxima)
    logit_grads = (probabilities - labels) / len(labels)
    maxima_grads = model.weights[:, :, None] * logit_grads * (activations > 0)

    argmax_positions = [
        start
        + (responses[:, start:stop] == maxima[:, :, text_index, None]).argmax(axis=2)
        for text_index, (start, stop) in enumerate(zip(offsets, offsets[1:]))
    ]
    positions = (
        np.stack(argmax_positions, axis=2) + np.arange(_REACH)[:, None, None, None]
    )
    dense_grads = [
        np.einsum("kft,jkftd->jfd", maxima_grads, vectors[positions]) * _kernel_mask(),
        maxima_grads.sum(axis=(0, 2)),
        activations @ logit_grads,
        logit_grads.sum(keepdims=True),
    ]
    return (
        dense_grads,
        positions,
        np.einsum("kft,jfd->jkftd", maxima_grads, model.kernels),
    )


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Fits all layers by backpropagation. With no training texts, every probability is near 0.

    Max pooling passes the gradient to only a few words of a long text, so random initialisation
    is slow to find the predictive words. The first embedding dimension is therefore initialised
    with a target encoding: each bucket's association with label 1. Training uses out-of-fold
    encodings to prevent label leakage, which would make the network overfit to words seen once.
    """
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if not len(texts):
        return model
    folds = np.arange(len(texts)) % _FOLDS
    fold_counts = [
        _word_counts(texts.filter(folds == f), labels[folds == f])
        for f in np.unique(folds)
    ]
    totals = sum(fold_counts)
    base_rate = labels.mean()
    association = _association(*totals, base_rate)
    out_of_fold_deltas = np.stack(
        [
            _association(*(totals - counts), base_rate) - association
            for counts in fold_counts
        ]
    )
    model.embeddings[:, 0] = association

    dense_params = [model.kernels, model.biases, model.weights, model.intercept]
    optimiser = Adam(dense_params, _RATE)
    for _ in range(_STEPS):
        batch_indices = rng.integers(len(texts), size=_BATCH_TEXTS)
        tokens = tokenize(texts.take(batch_indices))
        batch_labels = labels[batch_indices]
        vectors = model.embed(tokens.buckets)
        token_folds = folds[batch_indices][parent_indices(tokens.bounds)]
        vectors[: len(token_folds), 0] += out_of_fold_deltas[
            token_folds, tokens.buckets[:, : len(token_folds)]
        ].sum(axis=0)

        dense_grads, positions, vector_grads = compute_gradients(
            model, vectors, tokens.bounds, batch_labels
        )
        optimiser.step(
            [grad + _DECAY * param for grad, param in zip(dense_grads, dense_params)]
        )
        embedding_updates = (_EMBEDDING_RATE * vector_grads).astype(np.float32)
        for row in tokens.buckets:
            np.subtract.at(model.embeddings, row[positions], embedding_updates)
        model.embeddings[0] = 0
    return model


def _kernel_mask() -> np.ndarray:
    return (np.arange(_REACH)[:, None] < FILTER_WIDTHS)[:, :, None]


def _init_model(rng: np.random.Generator) -> TextCnn:
    n_filters = len(FILTER_WIDTHS)
    kernels = rng.normal(0, 0.3, (_REACH, n_filters, DIMENSIONS))
    kernels[:, :, 0] = 1 / np.array(FILTER_WIDTHS)
    return TextCnn(
        embeddings=np.zeros((BUCKETS, DIMENSIONS), np.float32),
        kernels=(kernels * _kernel_mask()).astype(np.float32),
        biases=rng.uniform(-0.5, 0.1, n_filters),
        weights=np.full((MAXIMA, n_filters), 0.1),
        intercept=np.array([-3.0]),
    )


def _word_counts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Counts each text's distinct words per bucket, and sums the capped counts by label."""
    counts = np.zeros(2 * BUCKETS, np.int32)
    for text_slice in iter_slices(texts):
        buckets, offsets = tokenize(texts[text_slice])
        text_bucket_keys = buckets[:, : offsets[-1]] + parent_indices(offsets) * BUCKETS
        unique_indices = np.unique(text_bucket_keys[0], return_index=True)[1]
        text_bucket_keys, word_counts = np.unique(
            text_bucket_keys[:, unique_indices], return_counts=True
        )
        text_indices, bucket_ids = np.divmod(text_bucket_keys, BUCKETS)
        capped_counts = word_counts.clip(max=_VOTES_PER_TEXT) * (bucket_ids > 0)
        np.add.at(
            counts,
            labels[text_slice][text_indices] * BUCKETS + bucket_ids,
            capped_counts.astype(np.int32),
        )
    return counts.reshape(2, BUCKETS)


def _association(
    negative: np.ndarray, positive: np.ndarray, base_rate: float
) -> np.ndarray:
    """Returns how far the positive rate's Wilson lower bound exceeds the base rate, scaled to [0, 1]."""
    negative, positive = (
        count.clip(min=0).astype(np.float32) for count in (negative, positive)
    )
    total, z = negative + positive, _CERTAINTY
    margin = z * np.sqrt(negative * positive / total.clip(min=1) + z * z / 4)
    lower_bound = (positive + z * z / 2 - margin) / (total + z * z)
    return (lower_bound - float(base_rate)).clip(min=0) / max(
        1 - float(base_rate), 1e-6
    )

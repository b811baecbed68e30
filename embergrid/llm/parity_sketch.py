"""Parity sketches of shingle sets.

Each shingle flips the bit indexed by its hash. Shared shingles cancel when two sketches are XORed,
so their Hamming distance is at most the size of the sets' symmetric difference. For similar sets
that size has an upper bound, the *slack*. If the sketches are split into more segments than the
slack, at least one segment must be identical in both, so an equi-join finds the pair.

The segmented sketch has one bit per 64-bit hash value, so unrelated texts do not share segments
even among billions of documents. It is never materialised: a segment's key is the XOR of its set
bit positions. To compute Hamming distances, the sketch is folded to a few bits per shingle.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from embergrid.llm.batches import (
    counts_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_starts,
)
from embergrid.llm.words import WHITESPACE_TABLE, hash_ngrams, splitmix64, split_words

SKETCH_SCHEMA = (
    "n_shingles long, home boolean, sketch int, slack long, keys array<long>"
)

_FIRST_BAND_MAX_SIZE = 32
_BAND_GROWTH = 1.5
# Using more segments than the slack lets a document exclude its most frequent keys from the join.
_SEGMENTS_PER_SLACK = 1.5
_EXTRA_SEGMENTS = 16
_FOLDED_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``percent`` / 100.

    A shingle is ``words`` consecutive words, split on ASCII whitespace and with A-Z lowercased. A
    shorter text is a single shingle. A text with no words has no shingles and matches nothing.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        # Below 70 percent the slack approaches the set size, and segments are no longer selective.
        if self.words < 1 or not 70 <= self.percent <= 100:
            raise ValueError(
                f"Need at least one word and a percent from 70 to 100, not {self}"
            )

    def slack(self, size):
        """Return the maximum symmetric difference between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent

    def allows(self, difference, total_size):
        """Return whether two sets match, given their symmetric difference and summed sizes."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingles of a text."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def band_tops(self) -> np.ndarray:
        """Return each band's maximum set size. Matching sets fall in the same or adjacent bands."""
        growth = max(_BAND_GROWTH, 100 / self.percent)
        max_sizes = [_FIRST_BAND_MAX_SIZE]
        while max_sizes[-1] < 2**31:
            max_sizes.append(math.ceil(max_sizes[-1] * growth))
        return np.array(max_sizes)


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def build_shingle_sets(texts: pa.Array, similarity: Similarity) -> ShingleSets:
    """Build the hashed shingle sets for a batch of texts."""
    words = split_words(texts, WHITESPACE_TABLE)
    width = similarity.words
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text still produces one full shingle.
    padded_offsets = counts_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()

    counts = np.maximum(word_counts - width + 1, word_counts.clip(max=1))
    hashes = hash_ngrams(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    distinct_indices = run_starts(hashes, offsets)
    return ShingleSets(
        hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def build_segmented_sketches(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, dict]:
    """Return the input row index of each sketch and the columns of :data:`SKETCH_SCHEMA`.

    A pair is joined in the size band of its smaller set. Each text therefore has a sketch in its
    own band (``home``), and another in the band below if it could match a set there. ``sketch``
    identifies a sketch within a document. Sketches of matching texts share at least one of their
    ``keys``, and each has at most ``slack`` keys that the other lacks.
    """
    sets = build_shingle_sets(texts, similarity)
    max_sizes = similarity.band_tops()
    home_bands = np.searchsorted(max_sizes, sets.sizes)
    needs_lower_band = (home_bands > 0) & (
        sets.sizes * similarity.percent <= 100 * max_sizes[home_bands - 1]
    )
    row_indices = np.concatenate(
        [np.arange(len(texts)), np.flatnonzero(needs_lower_band)]
    )
    bands = np.concatenate([home_bands, home_bands[needs_lower_band] - 1])
    sizes = sets.sizes[row_indices]
    slacks = similarity.slack(np.minimum(sizes, max_sizes[bands]))
    n_segments = _EXTRA_SEGMENTS + _SEGMENTS_PER_SLACK * similarity.slack(
        max_sizes[bands]
    )

    hashes = sets.hashes[concat_ranges(sets.bounds[row_indices], sizes)]
    offsets = counts_to_offsets(sizes)
    shift = np.uint64(32)
    segment_ids = (hashes >> shift) * np.repeat(
        n_segments.astype(np.uint64), sizes
    ) >> shift
    starts = run_starts(segment_ids, offsets)
    keys = np.bitwise_xor.reduceat(hashes, starts)
    offsets = np.searchsorted(starts, offsets)

    # Empty segments get no key. Two matching sketches that share only empty segments must both be
    # sparse, so sparse sketches get one sentinel key representing all of their empty segments.
    is_sparse = (sizes > 0) & (np.diff(offsets) <= slacks)
    keys = np.insert(keys, offsets[:-1][is_sparse], 0)
    offsets = offsets + counts_to_offsets(is_sparse)
    keys ^= np.repeat(splitmix64(bands), np.diff(offsets))

    return row_indices, {
        "n_shingles": sizes,
        "home": bands == home_bands[row_indices],
        "sketch": reduce_lists(np.add, keys, offsets).astype(np.int32) << 8
        | bands.astype(np.int32),
        "slack": slacks,
        "keys": list_array(keys.view(np.int64), offsets),
    }


def build_folded_sketches(sets: ShingleSets) -> np.ndarray:
    """Fold each set into a row of 64-bit words, with the width based on the mean set size."""
    width = 1 + int(sets.sizes.mean()) * _FOLDED_BITS_PER_SHINGLE // 64
    word_indices, bit_indices = np.divmod(
        sets.hashes % np.uint64(64 * width), np.uint64(64)
    )
    sketches = np.zeros(len(sets.sizes) * width, np.uint64)
    flat_indices = parent_indices(sets.bounds) * width + word_indices.astype(np.int64)
    np.bitwise_xor.at(sketches, flat_indices, np.uint64(1) << bit_indices)
    return sketches.reshape(-1, width)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return Hamming distances to ``others``, which are lower bounds on the symmetric differences."""
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)

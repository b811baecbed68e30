"""Per-line features that distinguish prose from lists, noise, all-caps text and repetition."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embergrid.llm.batches import flatten_to_bytes, parent_indices, reduce_lists
from embergrid.llm.words import WHITESPACE_TABLE, hash_ngrams, split_words

# Character classes by byte. Any ASCII byte not listed is a symbol.
_CHAR_CLASSES = (
    f"{string.ascii_lowercase}{string.whitespace}.?,;:'\"()-".encode()
    + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"!",
)
_PLAIN, _CAPITAL, _DIGIT, _EXCLAMATION, _SYMBOL = range(len(_CHAR_CLASSES) + 1)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, members in enumerate(_CHAR_CLASSES)
            if byte in members
        ),
        _SYMBOL,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3


class LineFeatures(NamedTuple):
    """Features and byte ``lengths`` of non-blank lines, with per-text offsets in ``bounds``."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Return one row per line: its own features, then those of the previous and next lines."""
    data, _ = flatten_to_bytes(texts, after=b"\n")
    words = split_words(texts, WHITESPACE_TABLE)
    char_classes = np.frombuffer(data.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    newlines = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    word_offsets = np.union1d([0], np.searchsorted(words.starts, newlines))
    starts = words.starts[word_offsets[:-1]]
    ends = words.ends[word_offsets[1:] - 1]
    lengths = ends - starts
    word_counts = np.diff(word_offsets)

    def byte_fraction(char_class: int) -> np.ndarray:
        return (
            reduce_lists(
                np.add,
                char_classes == char_class,
                np.append(starts, len(data)),
                np.int32,
            )
            / lengths
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return reduce_lists(np.add, mask, word_offsets, np.int32) / word_counts

    # Salt the hashes with the line index so that only repeats within a line count.
    hashes = np.append(
        np.uint64(0), words.hashes() + parent_indices(word_offsets).astype(np.uint64)
    )
    bigram_ids = pc.dictionary_encode(
        pa.array(hash_ngrams(hashes, 2))
    ).indices.to_numpy()
    is_repeated_bigram = np.diff(np.maximum.accumulate(bigram_ids), prepend=-1) == 0
    features = np.column_stack(
        [
            byte_fraction(_CAPITAL),
            byte_fraction(_DIGIT),
            _saturating_penalty(byte_fraction(_EXCLAMATION), 0.15),
            _saturating_penalty(byte_fraction(_SYMBOL), 0.1),
            _saturating_penalty(
                word_fraction(char_classes[words.ends - 1] == _SYMBOL), 0.3
            ),
            _saturating_penalty(word_fraction(hashes[1:] == hashes[:-1]), 0.5),
            _saturating_penalty(word_fraction(is_repeated_bigram), 1.0),
            word_fraction(words.ends - words.starts <= _SHORT_WORD_BYTES),
            np.log(word_counts).clip(max=6),
            np.log(lengths / word_counts).clip(max=4),
            np.ones(len(word_counts)),
        ]
    )
    text_offsets = np.searchsorted(word_offsets, words.bounds)
    is_first_line = np.isin(np.arange(len(features)), text_offsets)[:, None]
    prev_features = np.roll(features, 1, axis=0) * ~is_first_line
    next_features = np.roll(features * ~is_first_line, -1, axis=0)
    return LineFeatures(
        np.hstack([features, prev_features, next_features]), lengths, text_offsets
    )


def _saturating_penalty(fraction: np.ndarray, threshold: float) -> np.ndarray:
    """Return a quadratic penalty from 0 to 1 that saturates at ``threshold``.

    Small fractions are normal in prose and are barely penalised.
    """
    return (fraction / threshold).clip(max=1) ** 2

"""Tokenize batches of text and compute 64-bit hashes of words and word n-grams."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from embergrid.llm.batches import flatten_to_bytes, concat_ranges

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    separator_codes = {*separators, _SPACE}
    return bytes(
        _SPACE if code in separator_codes else code for code in range(256)
    ).lower()


# Split on ASCII whitespace.
WHITESPACE_TABLE = make_translation_table(range(0x09, 0x0E))
# Split on any non-alphanumeric ASCII character.
PUNCTUATION_TABLE = make_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


class Words(NamedTuple):
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds the word offsets of each text.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, truncated to ``max_bytes`` if given."""
        lengths = self.ends - self.starts
        return hash_spans(self.data, self.starts, lengths.clip(max=max_bytes))

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the words in the index range ``[start, stop)`` as byte strings."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Normalise and tokenize texts using a table from :func:`make_translation_table`."""
    data, text_offsets = flatten_to_bytes(texts, after=b" ")
    data = data.translate(table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = bits.astype(np.uint64, copy=False) + _HASH_MULTIPLIER
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = splitmix64(chunks[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
    hashes += lengths.astype(np.uint64) * _HASH_MULTIPLIER

    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    span = np.repeat(long_idx, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(long_idx), n_extra)
    tail = (
        chunks[starts[span] + offsets]
        & _LOW_BYTE_MASKS[(lengths[span] - offsets).clip(max=8)]
    )
    np.add.at(hashes, span, splitmix64(splitmix64(tail) + offsets.astype(np.uint64)))
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of ``ngram_size`` consecutive words."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.full(count, ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= hashes[offset : offset + count]
    return splitmix64(ngram_hashes)

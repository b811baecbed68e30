"""Load the pieces and scores of a SentencePiece model into arrays for vectorised lookups."""

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Byte-fallback tokens score this much below the least likely piece.
_BYTE_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """``surfaces`` and ``scores`` indexed by piece id, and a trie over the pieces' UTF-8 bytes.

    The trie's root is node 0. If ``256 * node + byte`` is entry ``i`` of ``branches``, that byte
    transitions to node ``i + 1``. ``node_pieces`` holds the id of the piece ending at each node, or
    -1. ``joins[a, b]`` is true if bytes ``a`` and ``b`` are adjacent in any piece.
    """

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    branches: pd.Index
    node_pieces: np.ndarray
    joins: np.ndarray
    prefix: bytes


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model on the driver, by default from ``TOKENIZER_DIR``.

    The model must be lossless: it needs byte fallback and must not normalise its input. Unigram
    scores are log probabilities and are used unchanged. BPE scores are merge ranks, which are
    converted to log probabilities using Zipf's law. The best path then contains valid ids for that
    model, but may differ from the result of standard BPE merging.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = np.array([model.piece_to_id(f"<0x{code:02X}>") for code in range(256)])
    probe = " ﬁ  A\t"
    if (
        not all(map(model.is_byte, byte_ids.tolist()))
        or model.decode(model.encode(probe)) != probe
    ):
        raise ValueError(f"{path} normalises texts or lacks byte fallback")

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    pieces = {
        i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in normal_ids
    }
    log_probabilities = _log_probabilities(
        np.array([model.get_score(i) for i in normal_ids])
    )
    scores = np.full(len(model), log_probabilities.min() - _BYTE_PENALTY)
    scores[normal_ids] = log_probabilities

    surfaces = pieces | {i: bytes([code]) for code, i in enumerate(byte_ids.tolist())}
    adds_prefix_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
    return Vocabulary(
        pa.array([surfaces.get(i, b"") for i in range(len(model))]),
        scores,
        byte_ids,
        *_build_trie(pieces),
        prefix=b" " if adds_prefix_space else b"",
    )


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if not np.array_equal(scores, np.round(scores)):
        return scores
    ranks = 1 + np.searchsorted(np.sort(-scores), -scores)
    return -np.log(ranks * np.sum(1 / ranks))


def _build_trie(pieces: dict[int, bytes]) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    transitions: dict[int, int] = {}
    terminals = {}
    for piece_id, piece in pieces.items():
        node = 0
        for code in piece:
            node = transitions.setdefault(256 * node + code, len(transitions) + 1)
        terminals[node] = piece_id
    node_pieces = np.full(len(transitions) + 1, -1, np.int32)
    node_pieces[list(terminals)] = list(terminals.values())

    is_adjacent = np.zeros((256, 256), bool)
    for pair in {pair for piece in pieces.values() for pair in zip(piece, piece[1:])}:
        is_adjacent[pair] = True
    return pd.Index(list(transitions)), node_pieces, is_adjacent

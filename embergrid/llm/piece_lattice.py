"""N-best segmentation of texts into pieces using forward Viterbi and backward A* (Nagata, 1994).

If two bytes are not adjacent in any vocabulary piece, no piece can span them, so a text's lattice
splits there into independent *chunks*, mostly words. A batch has far fewer distinct chunks than
words, and the forward pass is vectorised over all of them.
"""

from collections.abc import Iterator
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from embergrid.llm.batches import (
    counts_to_offsets,
    flatten_to_bytes,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from embergrid.llm.piece_vocabulary import Vocabulary

# This byte never occurs in UTF-8, so no piece can span it.
_CHUNK_END = b"\xff"
# Viterbi is vectorised across chunks up to this many bytes. The few longer ones finish in a loop.
_LOCKSTEP_BYTES = 64


class Segmentations(NamedTuple):
    """The best token ``ids`` per text, their offsets (``bounds``), ``scores`` and ``alternatives``.

    Each alternative is a score and a list of (start, length, replacement ids) edits.
    """

    ids: np.ndarray
    bounds: np.ndarray
    scores: np.ndarray
    alternatives: list[list[tuple[float, list[tuple[int, int, list[int]]]]]]


class Lattice:
    """Segmentation lattice for a set of chunks. Nodes are byte boundaries; edges are sorted by end.

    ``forward`` is the score of the best path from the start of the chunk to each node. An edge's
    loss is the forward score of its end node minus that of the best path arriving via the edge.
    """

    def __init__(self, chunks: pa.Array, vocabulary: Vocabulary):
        data, self.bounds = flatten_to_bytes(chunks, after=_CHUNK_END)
        self.firsts, self.lasts = self.bounds[:-1], self.bounds[1:] - 1
        self.starts, ends, self.pieces = _build_edges(
            np.frombuffer(data, np.uint8), vocabulary
        )
        self.incoming = counts_to_offsets(np.bincount(ends, minlength=len(data)))

        scores = vocabulary.scores[self.pieces]
        self.forward = self._viterbi(ends, scores)
        self.losses = self.forward[ends] - (self.forward[self.starts] + scores)

        # Break ties between incoming edges in favour of the longest piece, which sorts last.
        self.chosen = np.zeros(len(data), np.int64)
        optimal_edges = np.flatnonzero(self.losses == 0)
        np.maximum.at(self.chosen, ends[optimal_edges], optimal_edges)
        alternative_losses = np.where(
            self.chosen[ends] == np.arange(len(ends)), np.inf, self.losses
        )
        self.detours = np.full(len(data), np.inf)
        np.minimum.at(self.detours, ends, alternative_losses)

    def _viterbi(self, ends: np.ndarray, scores: np.ndarray) -> np.ndarray:
        forward = np.full(self.bounds[-1], -np.inf)
        forward[self.firsts] = 0
        depths = ends - self.firsts[parent_indices(self.bounds)[ends]]
        depths = depths.clip(max=_LOCKSTEP_BYTES).astype(np.uint8)
        split_points = np.cumsum(np.bincount(depths, minlength=_LOCKSTEP_BYTES))[
            :_LOCKSTEP_BYTES
        ]
        *edges_by_depth, deep_edges = np.split(
            np.argsort(depths, kind="stable"), split_points
        )
        for edges in edges_by_depth:
            np.maximum.at(
                forward, ends[edges], forward[self.starts[edges]] + scores[edges]
            )
        forward_view = forward.data
        for start, end, score in zip(
            *(array[deep_edges].data for array in (self.starts, ends, scores))
        ):
            forward_view[end] = max(forward_view[end], forward_view[start] + score)
        return forward

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's best-path piece ids, their offsets and the second-best path's loss."""
        visited = np.zeros(len(self.forward), bool)
        nodes, start_nodes = self.lasts, self.firsts
        while len(nodes):
            visited[nodes] = True
            nodes = self.starts[self.chosen[nodes]]
            nodes, start_nodes = (
                nodes[nodes > start_nodes],
                start_nodes[nodes > start_nodes],
            )
        nodes = np.flatnonzero(visited)
        offsets = np.searchsorted(nodes, self.bounds)
        margins = reduce_lists(np.minimum, self.detours[nodes], offsets)
        return self.pieces[self.chosen[nodes]], offsets, margins

    def search(
        self, chunk_ids: np.ndarray, n_paths: int
    ) -> Iterator[tuple[float, dict[int, list]]]:
        """Yield the best paths through a chunk sequence as (loss, piece ids by changed chunk).

        A* searches backward from the end. A node's forward score is an exact heuristic for the
        remaining path, so a partial path scores the best score minus the losses of its edges. Every
        entry can be completed at that score, so the agenda is pruned to the number of paths still
        needed. Ties go to the most recent entry.
        """
        start_nodes = self.firsts[chunk_ids].tolist()
        end_nodes = self.lasts[chunk_ids].tolist()
        agenda = [(0.0, len(end_nodes) - 1, end_nodes[-1], None)]
        while agenda:
            loss, chunk_index, node, suffix = agenda.pop()
            if node == start_nodes[chunk_index]:
                if chunk_index == 0:
                    yield loss, _changed_chunks(suffix)
                    n_paths -= 1
                    continue
                chunk_index, node = chunk_index - 1, end_nodes[chunk_index - 1]
            best_edge = self.chosen.item(node)
            for edge in range(self.incoming.item(node), self.incoming.item(node + 1)):
                step = (chunk_index, self.pieces.item(edge), edge != best_edge, suffix)
                agenda.append(
                    (
                        loss + self.losses.item(edge),
                        chunk_index,
                        self.starts.item(edge),
                        step,
                    )
                )
            agenda.sort(key=itemgetter(0), reverse=True)
            del agenda[:-n_paths]


def segment(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> Segmentations:
    """Return up to ``n_best`` highest-scoring segmentations of each full text."""
    distinct_chunks, chunk_ids, text_offsets = _split_into_chunks(texts, vocabulary)
    lattice = Lattice(distinct_chunks, vocabulary)
    pieces, piece_offsets, margins = lattice.best_paths()
    lengths, margins = np.diff(piece_offsets)[chunk_ids], margins[chunk_ids]
    offsets = counts_to_offsets(lengths)
    scores = reduce_lists(
        np.add, lattice.forward[lattice.lasts][chunk_ids], text_offsets
    )

    def iter_alternatives(start: int, stop: int, best_score: float) -> Iterator[tuple]:
        if start == stop or n_best == 1:
            return
        # Search only the n_best - 1 chunks with the smallest margins: no other change scores better.
        positions = start + np.sort(
            np.argsort(margins[start:stop], kind="stable")[: n_best - 1]
        )
        spans = list(
            zip(
                (offsets[positions] - offsets[start]).tolist(),
                lengths[positions].tolist(),
            )
        )
        for loss, changes in islice(
            lattice.search(chunk_ids[positions], n_best), 1, None
        ):
            yield best_score - loss, [
                (*spans[chunk_index], ids) for chunk_index, ids in changes.items()
            ]

    scored_ranges = zip(
        text_offsets.tolist(), text_offsets[1:].tolist(), scores.tolist()
    )
    ids = pieces[concat_ranges(piece_offsets[chunk_ids], lengths)]
    return Segmentations(
        ids,
        offsets[text_offsets],
        scores,
        [list(iter_alternatives(*t)) for t in scored_ranges],
    )


def _split_into_chunks(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct chunks, the dictionary index of each occurrence and per-text offsets."""
    data, offsets = flatten_to_bytes(texts, before=vocabulary.prefix)
    byte_values = np.frombuffer(data, np.uint8)
    can_split = ~vocabulary.joins & _is_utf8_char_start(np.arange(256))
    is_boundary = np.ones(len(byte_values) + 1, bool)
    is_boundary[1:-1] = can_split.ravel().take(
        byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _build_edges(byte_values: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Return the start, end and id of each matching piece, with byte fallback for unknown characters."""
    char_starts = np.flatnonzero(_is_utf8_char_start(byte_values))
    starts = ends = char_starts
    nodes, matches = np.zeros_like(starts), []
    is_known = byte_values == _CHUNK_END[0]
    while len(starts):
        nodes = vocabulary.branches.get_indexer(256 * nodes + byte_values[ends]) + 1
        active = np.flatnonzero(nodes)
        starts = starts[active]
        ends = ends[active] + 1
        nodes = nodes[active]
        pieces = vocabulary.node_pieces[nodes]
        terminal = np.flatnonzero(pieces >= 0)
        matches.append((starts[terminal], ends[terminal], pieces[terminal]))

    char_widths = np.zeros(len(byte_values), np.int64)
    char_widths[char_starts] = np.diff(char_starts, append=len(byte_values))
    for starts, ends, _ in matches[: char_widths.max(initial=0)]:
        is_known[starts[ends - starts == char_widths[starts]]] = True
    unknown_starts = char_starts[~is_known[char_starts]]
    fallback_starts = concat_ranges(unknown_starts, char_widths[unknown_starts])
    matches.insert(
        0,
        (
            fallback_starts,
            fallback_starts + 1,
            vocabulary.byte_ids[byte_values[fallback_starts]].astype(np.int32),
        ),
    )

    starts, ends, pieces = map(np.concatenate, zip(*matches))
    order = np.argsort(ends, kind="stable")
    return [starts[order], ends[order], pieces[order]]


def _is_utf8_char_start(byte_values: np.ndarray) -> np.ndarray:
    return byte_values & 0xC0 != 0x80


def _changed_chunks(suffix: tuple | None) -> dict[int, list[int]]:
    pieces_by_chunk: dict[int, list[int]] = {}
    changed = {}
    while suffix:
        chunk_index, piece, is_alternative, suffix = suffix
        pieces_by_chunk.setdefault(chunk_index, []).append(piece)
        if is_alternative:
            changed[chunk_index] = pieces_by_chunk[chunk_index]
    return changed

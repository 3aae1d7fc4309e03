"""Subword segmentation lattice with the Viterbi and forward-backward algorithms.

A node is a position between two bytes, and an edge is a piece. Computation is vectorised across
words: each step processes all nodes at the same offset from the start of their word.
"""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import (
    positions_within_groups,
    find_run_starts,
    to_list_array,
)
from shelfrank.llm.text import MEGABYTE, to_utf8_buffer
from shelfrank.llm.vocabulary import Vocabulary

SLICE_BYTES = MEGABYTE // 4


def _find_fallback_edges(
    vocabulary: Vocabulary, data: np.ndarray, word_ends: np.ndarray, matches: list
):
    """Return starts, ends and ids of fallback edges for out-of-vocabulary characters."""
    is_char_start = data & 0xC0 != 0x80
    is_char_start[:1] = is_char_start[word_ends[:-1] + 1] = True
    starts = np.flatnonzero(is_char_start)
    widths = np.zeros(len(data), np.int64)
    widths[starts] = np.diff(starts, append=len(data))
    needs_fallback = is_char_start.copy()
    needs_fallback[word_ends] = False
    for length, (match_starts, _) in enumerate(matches[:4], 1):
        needs_fallback[match_starts[widths[match_starts] == length]] = False
    if len(vocabulary.byte_ids):
        positions = np.flatnonzero(np.repeat(needs_fallback[starts], widths[starts]))
        return positions, positions + 1, vocabulary.byte_ids[data[positions]]
    positions = np.flatnonzero(needs_fallback)
    return (
        positions,
        positions + widths[positions],
        np.full(len(positions), vocabulary.unknown_id, np.int32),
    )


class Lattice:
    """The segmentation lattice of ``words``, each preceded by ``prefix``."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array, prefix: bytes = b""):
        # No piece contains the byte 0xFF, so edges cannot cross word boundaries.
        data, offsets = to_utf8_buffer(words, prefix, b"\xff")
        self._size = len(data)
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        matches = vocabulary.trie.matches(data)
        edges = [_find_fallback_edges(vocabulary, data, self._last, matches)]
        edges += [
            (pos, pos + length, ids) for length, (pos, ids) in enumerate(matches, 1)
        ]
        starts, ends, pieces = map(np.concatenate, zip(*edges))
        distances = positions_within_groups(np.diff(offsets))
        distances = distances.astype(np.min_scalar_type(distances.max(initial=0)))[ends]
        order = np.argsort(distances, kind="stable")
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = pieces[order]
        bounds = [*find_run_starts(distances[order]).tolist(), len(order)]
        self._steps = list(map(slice, bounds, bounds[1:]))

    def _origins(self) -> np.ndarray:
        initial_scores = np.full(self._size, -np.inf)
        initial_scores[self._first] = 0
        return initial_scores

    def best_pieces(self, scores: np.ndarray) -> pa.ListArray:
        """Return each word's Viterbi segmentation. Ties go to the longer last piece."""
        best = self._origins()
        weights = scores[self._pieces]
        backpointers = np.zeros(self._size, np.int64)
        for step in self._steps:
            np.maximum.at(
                best, self._ends[step], best[self._starts[step]] + weights[step]
            )
        best_edges = np.flatnonzero(best[self._starts] + weights == best[self._ends])
        np.maximum.at(backpointers, self._ends[best_edges], best_edges)
        piece_ids = np.full(self._size, -1, np.int32)
        nodes, word_starts = self._last, self._first
        while (active := nodes > word_starts).any():
            edges = backpointers[nodes[active]]
            word_starts = word_starts[active]
            nodes = self._starts[edges]
            piece_ids[nodes] = self._pieces[edges]
        starts = np.flatnonzero(piece_ids >= 0)
        return to_list_array(
            piece_ids[starts], np.diff(np.searchsorted(starts, self._last), prepend=0)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        log_alpha = self._origins()
        exp_sums = np.zeros(self._size)
        for step in self._steps:
            ends = self._ends[step]
            path_scores = log_alpha[self._starts[step]] + weights[step]
            np.maximum.at(log_alpha, ends, path_scores)
            max_scores = log_alpha[ends]
            np.add.at(exp_sums, ends, np.exp(path_scores - max_scores))
            log_alpha[ends] = max_scores + np.log(exp_sums[ends])
        return log_alpha

    def log_marginals(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        return self._forward(scores[self._pieces])[self._last]

    def expected_uses(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighted by word frequency."""
        weights = scores[self._pieces]
        log_alpha = self._forward(weights)
        node_counts = np.zeros(self._size)
        edge_counts = np.exp(log_alpha[self._starts] + weights - log_alpha[self._ends])
        node_counts[self._last] = word_counts
        for step in reversed(self._steps):
            edge_counts[step] *= node_counts[self._ends[step]]
            np.add.at(node_counts, self._starts[step], edge_counts[step])
        return np.bincount(self._pieces, edge_counts, len(scores))

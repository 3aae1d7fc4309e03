"""Weighted MinHash signatures of word shingles, using DartMinHash (Christiani, 2020).

Each possible element maps to a strip of the plane, with weight on one axis and rank on the other.
The strip is split into the weight regions [0, 1), [1, 2), [2, 4), ..., and hashing generates a
deterministic Poisson sequence of points ("darts" in the paper) for each region. A dart hits a set
if it lies below the element's weight. Each dart is assigned to one signature coordinate, which
keeps its lowest-ranked hit. Two sets then match on a coordinate with probability equal to their
weighted Jaccard similarity.

Darts are only generated up to a rank inversely proportional to the set's total weight, so ``k``
coordinates cost one hash per region and about ``k log k`` darts, instead of ``k`` hashes per
element.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    slice_by_size,
    expand_ranges,
    positions_within_groups,
    run_length_encode,
    splitmix64,
)
from shelfrank.llm.text import (
    MEGABYTE,
    ROW_BITS,
    hash_spans,
    slice_by_text_bytes,
    to_utf8_buffer,
    find_word_spans,
)

_ELEMENT_BITS = 64 - ROW_BITS
_ELEMENTS_PER_BATCH = 1 << 17


class WeightedSets(NamedTuple):
    """Sorted keys (set id in the high bits, element hash in the low bits) and their weights."""

    keys: np.ndarray
    weights: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The set id of each key."""
        return (self.keys >> _ELEMENT_BITS).view(np.int64)


def count_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Count the shingles of ``shingle_size`` lowercased words in one slice of texts.

    A text with fewer words, or none, yields a single shingle.
    """
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts), suffix=b"\n")
    starts, ends = find_word_spans(data)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    padded_counts = np.maximum(word_counts, shingle_size)
    text_starts = np.cumsum(padded_counts) - padded_counts
    shingle_counts = padded_counts - shingle_size + 1
    word_hashes = np.zeros(padded_counts.sum(), np.uint64)
    word_hashes[expand_ranges(text_starts, word_counts)] = hash_spans(
        data, starts, ends
    )
    hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[shift : shift + len(hashes)]
        )
    set_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _ELEMENT_BITS, shingle_counts
    )
    keys = set_prefixes | hashes[expand_ranges(text_starts, shingle_counts)] >> ROW_BITS
    return WeightedSets(*run_length_encode(np.sort(keys)))


def _weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return sum(min weights) / sum(max weights) for each pair of sets with the same id."""
    right_idx = np.searchsorted(right.keys, left.keys).clip(max=len(right.keys) - 1)
    min_weights = np.minimum(left.weights, right.weights[right_idx]) * (
        right.keys[right_idx] == left.keys
    )
    intersection = np.bincount(left.owners, min_weights)
    return intersection / (
        sum(np.bincount(side.owners, side.weights) for side in (left, right))
        - intersection
    )


def compute_similarities(
    texts: pa.Array, shingle_size: int, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the exact weighted Jaccard similarity of each index pair, shingling each text once."""
    chunks = [
        count_shingles(texts[rows], shingle_size)
        for rows in slice_by_text_bytes(MEGABYTE, texts)
    ]
    sizes = np.concatenate([np.bincount(chunk.owners) for chunk in chunks])
    keys, weights = map(np.concatenate, zip(*chunks))
    starts = np.cumsum(sizes) - sizes

    def gather_sets(rows: np.ndarray) -> WeightedSets:
        key_idx = expand_ranges(starts[rows], sizes[rows])
        set_prefixes = np.repeat(
            np.arange(len(rows), dtype=np.uint64) << _ELEMENT_BITS, sizes[rows]
        )
        return WeightedSets(
            set_prefixes | keys[key_idx] << ROW_BITS >> ROW_BITS, weights[key_idx]
        )

    similarities = np.empty(len(left_idx))
    costs = sizes[left_idx] + sizes[right_idx] + (_ELEMENTS_PER_BATCH >> ROW_BITS)
    for pairs in slice_by_size(costs, _ELEMENTS_PER_BATCH):
        similarities[pairs] = _weighted_jaccard(
            gather_sets(left_idx[pairs]), gather_sets(right_idx[pairs])
        )
    return similarities


def _hash_to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to exponentially distributed values."""
    return -np.log(((hashes >> 11).view(np.int64) + 0.5) * 2.0**-53)


def compute_signatures(
    sets: WeightedSets, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Return ``num_hashes`` 16-bit values per set. Sets must be non-empty and weights non-zero."""
    num_regions = np.ceil(np.log2(np.maximum(sets.weights, 1))).astype(np.int64) + 1
    region_idx = positions_within_groups(num_regions)
    region_widths = np.ldexp(1.0, np.maximum(region_idx - 1, 0))
    coverage = np.repeat(sets.weights, num_regions) / region_widths - (region_idx > 0)
    set_ids = np.repeat(sets.owners, num_regions)
    element_hashes = np.repeat(sets.keys << ROW_BITS, num_regions) ^ splitmix64(
        np.array([seed])
    )
    rng_states = splitmix64(element_hashes + region_idx.view(np.uint64))
    ranks = _hash_to_exponential(rng_states) / region_widths

    rank_steps = num_hashes / np.bincount(sets.owners, sets.weights)
    rank_limits = rank_steps * (np.log(num_hashes) + 1)
    min_ranks = np.full(len(rank_limits) * num_hashes, np.inf)
    signatures = np.zeros(len(min_ranks), np.uint16)
    while (
        is_incomplete := np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
    ).any():
        active = np.flatnonzero(ranks <= (rank_limits * is_incomplete)[set_ids])
        while len(active):
            darts = splitmix64(rng_states[active])
            dart_ranks = ranks[active]
            dart_set_ids = set_ids[active]
            hits = np.flatnonzero((darts >> 40) * 2.0**-24 < coverage[active])
            buckets = (
                dart_set_ids * num_hashes
                + ((darts >> 16 & 0xFFFFFF) * num_hashes >> 24).view(np.int64)
            )[hits]
            np.minimum.at(min_ranks, buckets, dart_ranks[hits])
            is_min = dart_ranks[hits] == min_ranks[buckets]
            signatures[buckets[is_min]] = darts[hits[is_min]]
            rng_states[active] = next_states = splitmix64(darts)
            ranks[active] = dart_ranks = (
                dart_ranks + _hash_to_exponential(next_states) / region_widths[active]
            )
            active = active[dart_ranks <= rank_limits[dart_set_ids]]
        rank_limits += 2 * rank_steps
    return signatures.reshape(-1, num_hashes)

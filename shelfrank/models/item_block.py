"""Per-task kernels that score a batch of visitors against a block of items.

A fast float32 matrix product prefilters the items. Only those that the approximate scores cannot
resolve are scored exactly, always with the same order of operations, so that identical vectors
get identical scores in every block and task.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    slice_by_size,
    expand_ranges,
    from_matrix,
    encode_pairs,
    positions_within_groups,
    find_run_starts,
    splitmix64,
    to_list_array,
    to_matrix,
)

# Matrix products of this shape fit in the CPU cache, which makes them several times faster.
_ROWS_PER_CHUNK = 64
_COLUMNS_PER_CHUNK = 1024
# Visitors per top-k chunk; large enough that many of them need the same columns.
_LISTS_PER_CHUNK = 1024
# Lists are truncated to k after roughly this many candidates, regardless of ties.
_CANDIDATES_PER_CHUNK = 1 << 17
# For a visitor with at least this many pairs, one sort is cheaper than prefiltering per pair.
_SORTED_PAIRS = 64
# When only the top ranks matter, pairs are first compared with this many likely high scorers.
_NUM_LEADING_ITEMS = 4096
# Number of pairs per exact rescoring chunk, and the maximum per matrix product.
_PAIRS_AT_ONCE = 4096
_PAIRS_PER_PRODUCT = 256
_CACHE_LINE_BYTES = 64


class _VisitorBatch(NamedTuple):
    """A chunk of visitor ``rows`` prepared for scoring.

    Approximate scores exclude the ``bias`` and are divided by ``unit``, which normalises them to
    [-1, 1]. Their absolute error is less than half of the tolerance ``doubt``.
    """

    rows: pa.RecordBatch
    factors: np.ndarray
    bias: np.ndarray
    directions: np.ndarray
    unit: np.ndarray
    doubt: float

    def level(self) -> np.ndarray:
        """Return each row's threshold: the lowest approximate score that may reach its ``bar``."""
        return np.clip(
            (self.rows["bar"].to_numpy() - self.bias) / self.unit - self.doubt, -2, 2
        )

    def weights(self, threshold: np.ndarray) -> np.ndarray:
        """Return rows whose product with a strip is the approximate score minus ``threshold``."""
        return np.column_stack([self.directions, -threshold]).astype(np.float32)


class _ScoredItems(NamedTuple):
    """Item ids and exact scores, with the visitor ``row`` that each belongs to."""

    row: np.ndarray
    id: np.ndarray
    score: np.ndarray


class _WeightedStrips(NamedTuple):
    """Strips that count every item once: each of their ``columns`` represents ``weights`` items."""

    strips: list[np.ndarray]
    columns: np.ndarray
    weights: np.ndarray


def _select_top_k(parts: list[_ScoredItems], k: int) -> _ScoredItems:
    """Return each row's top ``k`` entries by descending score, breaking ties by ascending id."""
    row, ids, score = map(np.concatenate, zip(*parts))
    order = np.argsort(-score)
    order = order[np.argsort(row[order].astype(np.uint16), kind="stable")]
    row, score = row[order], score[order]
    tie_indices = np.flatnonzero((row[1:] == row[:-1]) & (score[1:] == score[:-1]))
    tied = np.zeros(len(row), bool)
    tied[tie_indices] = tied[tie_indices + 1] = True
    order[tied] = order[tied][np.lexsort((ids[order[tied]], -score[tied], row[tied]))]
    in_top_k = positions_within_groups(np.bincount(row)) < k
    return _ScoredItems(row[in_top_k], ids[order[in_top_k]], score[in_top_k])


def _get_carried_entries(rows: pa.RecordBatch) -> _ScoredItems:
    """Return the ``itemids`` and ``scores`` carried over from other blocks, if any."""
    if "itemids" not in rows.schema.names:
        return _ScoredItems(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    lengths = pc.list_value_length(rows["itemids"]).fill_null(0).to_numpy()
    values = (rows[name].flatten().to_numpy() for name in ("itemids", "scores"))
    return _ScoredItems(np.repeat(np.arange(len(rows)), lengths), *values)


def _allocate_aligned(shape: tuple[int, ...], dtype: str | type) -> np.ndarray:
    """Allocate a cache-line-aligned array, so that no SIMD instruction spans two cache lines."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(size + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:size]
        .view(dtype)
        .reshape(shape)
    )


def _group_pairs_by_visitor(visitorids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield small matrices of pair indices, with one row per visitor."""
    offsets = find_run_starts(visitorids)
    sizes = np.diff(offsets, append=len(visitorids))
    starts = find_run_starts(sizes)
    for size, group_offsets in zip(sizes[starts], np.split(offsets, starts[1:])):
        num_rows = np.clip(_PAIRS_PER_PRODUCT // size, 1, _ROWS_PER_CHUNK)
        for start in range(0, len(group_offsets), num_rows):
            yield group_offsets[start : start + num_rows, None] + np.arange(size)


def _count_scores_above_limits(
    strips: dict[int, np.ndarray],
    directions: np.ndarray,
    limits: np.ndarray,
    counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Compare each visitor's approximate scores with a lower and an upper limit for each pair.

    Fills ``counts``, by strip and pair, with the number of scores above both limits. Yields the
    pairs with a score between the limits, the strip index, and masks of the scores above each
    limit. Buffers are reused across strips so that they stay in the CPU cache.
    """
    scores = _allocate_aligned((len(directions), _COLUMNS_PER_CHUNK), np.float32)
    above = _allocate_aligned((counts.shape[1], 2, _COLUMNS_PER_CHUNK), bool)
    limits = limits.reshape(len(directions), -1, 1)
    compare_args = (
        scores[:, None],
        limits,
        above.reshape(len(directions), -1, _COLUMNS_PER_CHUNK),
    )
    # Sum eight flags at a time as the bytes of a uint64. Strips are too short to overflow a byte.
    words = above.view(np.uint64)
    sums = np.zeros((*counts.shape, 2), np.uint64)
    for strip_idx, strip in strips.items():
        np.matmul(directions, strip, scores)
        np.greater(*compare_args)
        lower, upper = np.einsum("plw->pl", words, out=sums[strip_idx]).T
        if len(borderline := (lower != upper).nonzero()[0]):
            yield borderline, strip_idx, above.take(borderline, axis=0)
    counts[:] = np.einsum("spb->sp", sums[:, :, 1:].view(np.uint8), dtype=np.uint16)


def _find_borderline_cells(
    comparisons: Iterator[tuple[np.ndarray, int, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, strip index and offset of scores between two limits, in bounded batches.

    ``comparisons`` yields row indices, a strip index, and masks of the scores above each limit.
    """
    for first in comparisons:
        pending, size = [first], first[2].size
        while size < 2 * _CANDIDATES_PER_CHUNK and (
            comparison := next(comparisons, None)
        ):
            pending.append(comparison)
            size += comparison[2].size
        rows, strip_indices, masks = zip(*pending)
        above = np.concatenate(masks)
        strip_idx = np.repeat(strip_indices, list(map(len, rows)))
        mask_row, offset = np.divmod(
            np.flatnonzero(above[:, 0] != above[:, 1]), _COLUMNS_PER_CHUNK
        )
        yield np.concatenate(rows)[mask_row], strip_idx[mask_row], offset


def _find_nonnegative_cells(
    weights: np.ndarray, strip: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, column and value of each non-negative cell of ``weights @ strip``."""
    cells, values = [], []
    for start in range(0, len(weights), _ROWS_PER_CHUNK):
        margins = (weights[start : start + _ROWS_PER_CHUNK] @ strip).ravel()
        indices = (margins >= 0).nonzero()[0]
        cells.append(indices + start * _COLUMNS_PER_CHUNK)
        values.append(margins[indices])
    return *np.divmod(np.concatenate(cells), _COLUMNS_PER_CHUNK), np.concatenate(values)


def _stack_item_factors(items: pa.Table) -> np.ndarray:
    """Copy each item's factors and bias into one row of a matrix, batch by batch."""
    vectors = np.empty((len(items), len(items["factors"][0]) + 1))
    start = 0
    for batch in filter(len, items.to_batches()):
        rows = vectors[start : start + len(batch)]
        rows[:, :-1], rows[:, -1] = to_matrix(batch["factors"]), batch["bias"]
        start += len(batch)
    return vectors


def _take_in_place(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Move ``rows`` to the top of ``matrix`` and return a view of them, avoiding a full copy."""
    for column in matrix.T:
        column[: len(rows)] = column[rows]
    return matrix[: len(rows)]


def _make_zero_factors(num_rows: int) -> pa.Array:
    return from_matrix(np.zeros((num_rows, 1)))


class ItemBlock:
    """A bounded, non-empty set of items, indexed in ascending order of ``ids``.

    Vectors are deduplicated into columns, so identical items are scored once. A column's items are
    ``members[starts[column]:][:copies[column]]``, in ascending order. Columns with similar biases
    and norms are grouped into fixed-width strips. A strip's maximum bias and norm bound its scores,
    which determines the visitors that can skip it.
    """

    def __init__(self, items: pa.Table):
        id_order = np.argsort(items["itemid"].to_numpy(), kind="stable")
        self.ids = items["itemid"].to_numpy()[id_order]
        vectors = _take_in_place(_stack_item_factors(items), id_order)
        # Normalise negative zeros so that equal vectors are bitwise identical.
        vectors += 0.0
        norms = np.sqrt(np.einsum("if,if->i", vectors[:, :-1], vectors[:, :-1]))
        bias = vectors[:, -1].copy()
        bucket_size = math.isqrt(len(bias) * _COLUMNS_PER_CHUNK)
        bias_buckets = np.searchsorted(np.sort(-bias)[bucket_size::bucket_size], -bias)
        hashes = vectors.view(np.uint32) @ splitmix64(
            np.arange(2 * vectors.shape[1])
        ).astype("u4")
        self.members = np.lexsort((hashes, -norms, bias_buckets.astype(np.uint16)))
        vectors = _take_in_place(vectors, self.members)
        self.starts = np.flatnonzero(
            np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        )
        self.copies = np.diff(self.starts, append=len(vectors))
        self.column_of = np.empty_like(self.members)
        self.column_of[self.members] = np.repeat(
            np.arange(len(self.starts)), self.copies
        )

        self.vectors = vectors = _take_in_place(vectors, self.starts)
        self.longest = np.hypot(norms, bias).max() or 1.0
        strip_starts = np.arange(0, len(vectors), _COLUMNS_PER_CHUNK)
        extents = np.column_stack([norms, bias])[self.members[self.starts]]
        self.extents = np.maximum.reduceat(extents, strip_starts) / self.longest
        # Pad the last strip with NaN so that padding columns never pass a threshold.
        shape = len(strip_starts), vectors.shape[1] + 1, _COLUMNS_PER_CHUNK
        self.strips = np.full(shape, np.nan, np.float32)
        for strip, columns in zip(self.strips, np.split(vectors, strip_starts[1:])):
            strip[:-1, : len(columns)] = columns.T / self.longest
        # The trailing row of ones lets the same matrix product subtract each visitor's threshold.
        self.strips[:, -1] = 1

    @classmethod
    def restored(cls, state: dict) -> "ItemBlock":
        """Rebuild a block from its ``vars()`` without copying the arrays."""
        block = cls.__new__(cls)
        block.__dict__ = state
        return block

    @cached_property
    def _by_bias(self) -> "ItemBlock":
        """The same items with zeroed factors, so that items with equal bias share a column."""
        factors = _make_zero_factors(len(self.ids))
        bias = self.vectors[self.column_of, -1]
        return ItemBlock(
            pa.table({"itemid": self.ids, "factors": factors, "bias": bias})
        )

    @cached_property
    def _leaders(self) -> "ItemBlock":
        """The items with the largest sum of factor norm and bias."""
        priority = np.linalg.norm(self.vectors[:, :-1], axis=1) + self.vectors[:, -1]
        items = np.argsort(-priority[self.column_of])[:_NUM_LEADING_ITEMS]
        vectors = self.vectors[self.column_of[items]]
        features = {
            "factors": from_matrix(vectors[:, :-1]),
            "bias": vectors[:, -1].copy(),
        }
        return ItemBlock(pa.table({"itemid": self.ids[items], **features}))

    def _apply(self, kernel: Callable, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Run ``kernel``, using the bias-only block for zero-factor rows to score ties once."""
        is_zero = ~to_matrix(batch["factors"]).any(axis=1)
        if not is_zero.any():
            return kernel(self, batch)
        zero_rows = batch.filter(is_zero).drop_columns("factors")
        zero_rows = zero_rows.append_column(
            "factors", _make_zero_factors(len(zero_rows))
        )
        parts = [(self, batch.filter(~is_zero)), (self._by_bias, zero_rows)]
        results = pa.concat_batches(
            [kernel(block, rows) for block, rows in parts if len(rows)]
        )
        return results.take(np.argsort(np.argsort(is_zero, kind="stable")))

    def _in_chunks(
        self, batch: pa.RecordBatch, size: int = _ROWS_PER_CHUNK
    ) -> Iterator[_VisitorBatch]:
        factors = to_matrix(batch["factors"])
        bias = batch["bias"].to_numpy()
        augmented = np.column_stack([factors, np.ones(len(batch))])
        norms = np.linalg.norm(augmented, axis=1)
        directions = augmented / norms[:, None]
        scale = norms * self.longest
        tol = (3 * augmented.shape[1] + 8) * np.finfo(np.float32).eps + 1e-15 * abs(
            bias
        ) / scale
        for start in range(0, len(batch), size):
            rows = slice(start, start + size)
            parts = (
                values[rows] for values in (batch, factors, bias, directions, scale)
            )
            yield _VisitorBatch(*parts, float(tol[rows].max()))

    def _bounds(self, visitors: _VisitorBatch) -> np.ndarray:
        """Return an upper bound on the approximate scores for each strip and row."""
        norms = np.linalg.norm(visitors.directions[:, :-1], axis=1)
        return self.extents @ np.array([norms, visitors.directions[:, -1]])

    def _exact(
        self, visitors: _VisitorBatch, row: np.ndarray, column: np.ndarray
    ) -> np.ndarray:
        items = self.vectors.take(column, axis=0)
        total = np.zeros(len(row))
        for products in (visitors.factors.take(row, axis=0) * items[:, :-1]).T:
            total += products
        return total + visitors.bias[row] + items[:, -1]

    def _hopefuls(
        self,
        visitors: _VisitorBatch,
        k: int,
        seen_row: np.ndarray,
        seen_column: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate rows and columns that include each row's top ``k`` unseen items.

        Strips with the highest score bounds are scanned first. Each row's threshold rises towards
        its k-th best score so far, and strips that cannot reach the threshold are skipped.
        """
        bounds, threshold = self._bounds(visitors), visitors.level()
        order = np.argsort(-bounds.sum(axis=1))
        order = order[(bounds >= threshold).any(axis=1)[order]]

        def tighten_threshold(scores: np.ndarray) -> np.ndarray:
            kth_best = np.partition(scores, -k, axis=1)[:, -k].astype(np.float64)
            return np.maximum(threshold, kth_best - visitors.doubt)

        def flush_candidates() -> tuple[np.ndarray, np.ndarray]:
            row, column, score = map(np.concatenate, zip(*pending))
            pending.clear()
            is_candidate = score >= threshold[row]
            return row[is_candidate], column[is_candidate]

        if len(order) and k <= _COLUMNS_PER_CHUNK and threshold.min() < -1:
            scores = visitors.weights(np.zeros(len(threshold))) @ self.strips[order[0]]
            scores[:, len(self.vectors) - order[0] * _COLUMNS_PER_CHUNK :] = -np.inf
            in_strip = seen_column // _COLUMNS_PER_CHUNK == order[0]
            scores[seen_row[in_strip], seen_column[in_strip] % _COLUMNS_PER_CHUNK] = (
                -np.inf
            )
            threshold = tighten_threshold(scores)
        # Columns share buckets, so the k-th largest maximum is at most the k-th best score.
        maxima = np.full((len(threshold), 4 * k), -np.inf, np.float32)
        seen = encode_pairs(seen_row, seen_column)
        weights = visitors.weights(threshold)
        pending = []
        num_pending = 0
        for num_scanned, strip_idx in enumerate(order, 1):
            if len(active := np.flatnonzero(bounds[strip_idx] >= threshold)):
                row, column, margins = _find_nonnegative_cells(
                    weights.take(active, axis=0), self.strips[strip_idx]
                )
                row, column = active[row], column + strip_idx * _COLUMNS_PER_CHUNK
                pending.append((row, column, margins + threshold[row]))
                num_pending += len(row)
                score = pending[-1][2].astype(np.float32)
                if len(seen):
                    score[np.isin(encode_pairs(row, column), seen)] = -np.inf
                np.maximum.at(maxima.ravel(), row * (4 * k) + column % (4 * k), score)
            if num_scanned.bit_count() == 1:
                threshold = tighten_threshold(maxima)
                weights = visitors.weights(threshold)
            if num_pending >= 6 * _CANDIDATES_PER_CHUNK:
                num_pending = 0
                yield flush_candidates()
        if pending:
            yield flush_candidates()

    def _top_of_chunk(self, visitors: _VisitorBatch, k: int) -> tuple[np.ndarray, ...]:
        """Return the flattened ids and scores of the top-k lists, and the length of each list."""
        seen = visitors.rows["seen"]
        min_score = visitors.rows["bar"].to_numpy()
        seen_counts = pc.list_value_length(seen).to_numpy()
        seen_row = np.repeat(np.arange(len(seen)), seen_counts)
        seen_item = np.searchsorted(self.ids, pc.list_flatten(seen).to_numpy())

        def score_unseen(
            row: np.ndarray, column: np.ndarray, counts: np.ndarray
        ) -> _ScoredItems:
            score = self._exact(visitors, row, column)
            counts = counts * (score >= min_score[row])
            item = self.members[expand_ranges(self.starts[column], counts)]
            row = np.repeat(row, counts)
            score = np.repeat(score, counts)
            is_unseen = ~np.isin(
                encode_pairs(row, item), encode_pairs(seen_row, seen_item)
            )
            return _ScoredItems(
                row[is_unseen], self.ids[item[is_unseen]], score[is_unseen]
            )

        top_k = _select_top_k([_get_carried_entries(visitors.rows)], k)
        block_k = min(k, len(self.ids))
        for row, column in self._hopefuls(
            visitors, block_k, seen_row, self.column_of[seen_item]
        ):
            counts = np.minimum(self.copies[column], block_k + seen_counts[row])
            for part in slice_by_size(counts, _CANDIDATES_PER_CHUNK):
                top_k = _select_top_k(
                    [top_k, score_unseen(row[part], column[part], counts[part])], k
                )
        return top_k.id, top_k.score, np.bincount(top_k.row, minlength=len(seen))

    def _top_of_batch(self, batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        chunks = (
            self._top_of_chunk(rows, k)
            for rows in self._in_chunks(batch, _LISTS_PER_CHUNK)
        )
        ids, scores, lengths = map(np.concatenate, zip(*chunks))
        lists = {
            "itemids": to_list_array(ids, lengths),
            "scores": to_list_array(scores, lengths),
        }
        return pa.record_batch({"visitorid": batch["visitorid"], **lists})

    def top_items(self, batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each visitor's top ``k`` items that score at least ``bar``, excluding ``seen``.

        Any ``itemids`` and ``scores`` carried over from other blocks are merged into the ranking.
        """
        return self._apply(partial(ItemBlock._top_of_batch, k=k), batch)

    @cached_property
    def _member_codes(self) -> np.ndarray:
        return encode_pairs(self.column_of[self.members], self.members)

    @cached_property
    def _census(self) -> _WeightedStrips:
        """The block's strips, plus extra strips weighted by powers of two to count duplicates."""
        strips = list(self.strips[:, :-1])
        weights = [1] * len(self.strips)
        columns = [np.arange(len(strips) * _COLUMNS_PER_CHUNK).reshape(len(strips), -1)]
        for bit in range(int(self.copies.max() - 1).bit_length()):
            duplicated = np.flatnonzero((self.copies - 1) >> bit & 1)
            for start in range(0, len(duplicated), _COLUMNS_PER_CHUNK):
                part = duplicated[start : start + _COLUMNS_PER_CHUNK]
                strips.append(np.full_like(strips[0], np.nan))
                strips[-1][:, : len(part)] = self.vectors[part].T / self.longest
                columns.append(np.resize(part, _COLUMNS_PER_CHUNK))
                weights.append(1 << bit)
        return _WeightedStrips(strips, np.vstack(columns), np.array(weights))

    def _screen(
        self, visitors: _VisitorBatch, higher: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Count items clearly above each row's ``bar`` into ``higher``; yield borderline cases."""
        threshold = visitors.level()
        weighted = self._census
        limits = np.column_stack(
            [threshold, threshold + min(2 * visitors.doubt, 4)]
        ).astype(np.float32)
        needs_scan = np.ones((len(threshold), len(weighted.strips)), bool)
        needs_scan[:, : len(self.strips)] = (self._bounds(visitors) >= threshold).T
        for group in _group_pairs_by_visitor(visitors.rows["visitorid"].to_numpy()):
            rows, directions = group.ravel(), visitors.directions[group[:, 0]].astype(
                np.float32
            )
            strips = {
                i: weighted.strips[i]
                for i in np.flatnonzero(needs_scan[rows].any(axis=0))
            }
            counts = np.empty((len(weighted.strips), len(rows)), np.int64)
            for borderline, strip_idx, above in _count_scores_above_limits(
                strips, directions, limits[rows], counts
            ):
                yield rows[borderline], strip_idx, above
            higher[rows] += weighted.weights @ counts

    def _rivals_of_chunk(self, visitors: _VisitorBatch) -> np.ndarray:
        """Compute rank counts from approximate scores, rescoring borderline items exactly."""
        pair_scores = visitors.rows["bar"].to_numpy()
        item_idx = np.searchsorted(self.ids, visitors.rows["itemid"].to_numpy())
        higher, equal, tied_ahead = np.zeros((3, len(pair_scores)), np.int64)
        for row, strip_idx, offset in _find_borderline_cells(
            self._screen(visitors, higher)
        ):
            column = self._census.columns[strip_idx, offset]
            score = self._exact(visitors, row, column)
            np.add.at(
                higher,
                row,
                (score > pair_scores[row]) * self._census.weights[strip_idx],
            )
            # A tied column may appear in several strips; count it only in its original strip.
            ties = (score == pair_scores[row]) & (strip_idx < len(self.strips))
            row, column = row[ties], column[ties]
            member_idx = np.searchsorted(
                self._member_codes, encode_pairs(column, item_idx[row])
            )
            np.add.at(equal, row, self.copies[column])
            np.add.at(tied_ahead, row, member_idx - self.starts[column])
        return np.array([higher, equal, higher + tied_ahead])

    def _rivals_of_visitor(self, pairs: pa.RecordBatch) -> np.ndarray:
        """Compute rank counts for one visitor's pairs by scoring and sorting the block once."""
        columns = np.arange(len(self.vectors))
        pair_scores = pairs["bar"].to_numpy()
        visitor = next(self._in_chunks(pairs[:1]))
        scores = self._exact(visitor, np.zeros_like(columns), columns)[self.column_of]
        order = np.argsort(scores)
        ascending = scores[order]
        left, right = (
            np.searchsorted(ascending, pair_scores, side) for side in ("left", "right")
        )
        codes = np.sort(encode_pairs(np.searchsorted(ascending, ascending), order))
        pair_codes = encode_pairs(
            left, np.searchsorted(self.ids, pairs["itemid"].to_numpy())
        )
        tied_ahead = np.minimum(np.searchsorted(codes, pair_codes), right) - left
        return np.array(
            [len(scores) - right, right - left, len(scores) - right + tied_ahead]
        )

    def _rivals_of_batch(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.zeros((3, len(pairs)), np.int64)
        use_prefilter = np.ones(len(pairs), bool)
        offsets = np.append(find_run_starts(pairs["visitorid"].to_numpy()), len(pairs))
        sizes = np.diff(offsets)
        for visitor_idx in np.flatnonzero(sizes >= _SORTED_PAIRS):
            rows = slice(offsets[visitor_idx], offsets[visitor_idx + 1])
            counts[:, rows], use_prefilter[rows] = (
                self._rivals_of_visitor(pairs[rows]),
                False,
            )
        if use_prefilter.any():
            # Group visitors by pair count, then threshold, so high-threshold groups skip strips.
            thresholds = next(self._in_chunks(pairs, len(pairs))).level()
            min_thresholds = np.minimum.reduceat(thresholds, offsets[:-1])
            rows = np.lexsort(np.repeat([min_thresholds, sizes], sizes, axis=1))
            rows = rows[use_prefilter[rows]]
            chunks = self._in_chunks(pairs.take(rows), _PAIRS_AT_ONCE)
            with np.errstate():
                # With a larger buffer, NumPy would first materialize each limit as a full row.
                np.setbufsize(_COLUMNS_PER_CHUNK)
                counts[:, rows] = np.hstack(
                    [self._rivals_of_chunk(chunk) for chunk in chunks]
                )
        keys = {name: pairs[name] for name in ("visitorid", "itemid", "bar")}
        return pa.record_batch(keys | dict(zip(("higher", "equal", "ahead"), counts)))

    def count_rivals(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        """Count the items that score above each pair's ``bar``, equal it, or rank ahead of it."""
        return self._apply(ItemBlock._rivals_of_batch, pairs)

    def count_rivals_up_to(self, pairs: pa.RecordBatch, limit: int) -> pa.RecordBatch:
        """Like ``count_rivals``, but may stop early once ``limit`` items rank ahead of a pair."""
        counts = self._leaders.count_rivals(pairs)
        is_below_limit = counts["ahead"].to_numpy() < limit
        if len(self.ids) <= _NUM_LEADING_ITEMS or not is_below_limit.any():
            return counts
        exact_counts = self.count_rivals(pairs.filter(is_below_limit))
        return pa.concat_batches([counts.filter(~is_below_limit), exact_counts])

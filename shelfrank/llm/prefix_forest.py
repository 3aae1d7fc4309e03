"""Approximate maximum inner product search using an LSH forest.

Each tree is a sorted array with one long random-hyperplane hash per vector (Bawa et al., 2005).
A query descends to its longest matching prefix, then ascends all trees in lockstep and scores the
candidates added by each shorter prefix. It stops once any better vector would have been found with
the target probability (Aumueller et al., 2019), so difficult data costs runtime rather than recall.

Queries are processed in batches, and those that reach the same tree node share one matrix product
with its vectors. Only the few pairs that can enter a query's top k are then scored exactly.

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest. Every
block of queries is searched against every shard, and the per-shard results are merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shelfrank.functions.arrays import (
    slice_by_size,
    expand_ranges,
    encode_pairs,
    run_length_encode,
    find_run_starts,
    to_matrix,
)
from shelfrank.operators.joins import get_parallelism
from shelfrank.operators.ordering import top_k_per_group

# The remaining bits of a 64-bit key store the tree index, so one array holds the whole forest.
HASH_BITS = 55
_MIN_QUERIES_PER_BATCH = 128
_PAIRS_AT_ONCE = 1 << 15
_VECTORS_AT_ONCE = 256
_STACKED_VECTORS = 1024


@dataclass(frozen=True)
class ForestSettings:
    """Index parameters and target recall (the probability of finding each true neighbour)."""

    recall: float = 0.96
    trees: int = 64
    min_shards: int = 4
    shard_vectors: int = 65_536
    block_queries: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.trees <= 256:
            raise ValueError("A forest has between 1 and 256 trees.")


def _make_slices(length: int, max_size: int) -> list[slice]:
    return [slice(start, start + max_size) for start in range(0, length, max_size)]


def _coalesce_pair_batches(pairs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays of pairs into batches to amortize the cost of a top-k merge."""
    buffered, count = [], 0
    for chunk in pairs:
        buffered.append(chunk)
        count += len(chunk)
        if count >= _PAIRS_AT_ONCE // 2:
            yield np.concatenate(buffered)
            buffered, count = [], 0
    if count:
        yield np.concatenate(buffered)


class PrefixForest:
    """LSH forest index over one shard's vectors."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self.vectors, self.settings = vectors, settings
        self.scored = 0
        shape = settings.trees, vectors.shape[1] + 1, HASH_BITS
        self._planes = np.random.default_rng(settings.seed).standard_normal(shape)
        # An extra coordinate equalizes the norms, so ranking by angle also ranks by inner product.
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._longest = norms.max()
        extra_coord = np.sqrt(1 - (norms / self._longest) ** 2)
        self._keys, self._rows = self._hash(vectors / self._longest, extra_coord)
        # Single precision is enough to prefilter pairs before exact scoring.
        self._rough = (vectors / self._longest).astype(np.float32)

    def _hash(
        self, vectors: np.ndarray, extra_coord: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors' sorted hash keys across all trees, and the row index of each key."""
        keys = np.empty((self.settings.trees, len(vectors)), np.int64)
        byte_weights = 1 << np.arange(0, HASH_BITS, 8)
        for chunk in _make_slices(len(vectors), _STACKED_VECTORS):
            augmented = np.column_stack([vectors[chunk], extra_coord[chunk]])
            for tree, planes in enumerate(self._planes):
                bits = np.packbits(augmented @ planes > 0, axis=1, bitorder="little")
                keys[tree, chunk] = bits @ byte_weights | tree << HASH_BITS
        rows = np.argsort(keys).astype(np.int32)
        keys.sort()
        return keys.ravel(), rows.ravel()

    def _descend(
        self, keys: np.ndarray, query_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' insertion positions and each query's longest matching prefix length."""
        positions = np.searchsorted(self._keys, keys)
        min_xor = np.full(len(keys) // self.settings.trees, np.iinfo(np.int64).max)
        for side in (0, 1):
            np.minimum.at(
                min_xor,
                query_idx,
                self._keys.take(positions - side, mode="clip") ^ keys,
            )
        return positions, HASH_BITS - np.array(
            [int(bits).bit_length() for bits in min_xor]
        )

    def _widen(self, keys, query_idx, low, high, depth: int) -> tuple[np.ndarray, ...]:
        """Extend ``low`` and ``high`` in place to all entries sharing a key's ``depth``-bit prefix.

        Returns the query index, start and width of each newly covered node, in key order.
        """
        span = 1 << HASH_BITS - depth
        left = np.flatnonzero((self._keys.take(low - 1, mode="clip") ^ keys) < span)
        right = np.flatnonzero((self._keys.take(high, mode="clip") ^ keys) < span)
        new_low = np.searchsorted(self._keys, keys[left] & -span)
        new_high = np.searchsorted(self._keys, keys[right] | (span - 1), "right")
        starts = np.append(new_low, high[right])
        widths = np.append(low[left], new_high) - starts
        low[left], high[right] = new_low, new_high
        return (
            query_idx[np.append(left, right)][widths > 0],
            starts[widths > 0],
            widths[widths > 0],
        )

    def search(
        self, queries: np.ndarray, k: int, recall_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices, padded with -1, and their scores.

        The search stops once the top ``recall_k`` rows have been found with the target recall.
        """
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        keys, query_idx = self._hash(queries / norms[:, None], np.zeros(len(queries)))
        low, max_depths = self._descend(keys, query_idx)
        high, depth = low.copy(), max_depths.max()
        rows = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), -np.inf)
        unit_queries = (queries / norms[:, None]).astype(np.float32)
        thresholds = self._bars(scores[:, -1], norms)
        while len(query_idx):
            new_nodes = (
                self._widen(
                    keys[chunk], query_idx[chunk], low[chunk], high[chunk], depth
                )
                for chunk in _make_slices(len(keys), _PAIRS_AT_ONCE)
            )
            candidates = (
                batch
                for nodes in new_nodes
                for batch in self._candidates(*nodes, unit_queries, thresholds)
            )
            for pairs in _coalesce_pair_batches(candidates):
                self._offer(queries, pairs, rows, scores)
                thresholds[:] = self._bars(scores[:, -1], norms)
            cosine = np.nan_to_num(scores[:, recall_k - 1] / norms / self._longest)
            collision_prob = 1 - np.arccos(cosine.clip(-1, 1)) / np.pi
            miss_prob = (1 - collision_prob**depth) ** self.settings.trees
            is_active = ((miss_prob > 1 - self.settings.recall) | (max_depths < depth))[
                query_idx
            ]
            if not is_active.all():
                keys, query_idx, low, high = (
                    column[is_active] for column in (keys, query_idx, low, high)
                )
            depth -= 1
        return rows, scores

    def _bars(self, kth_scores: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return float32 cosine thresholds below which a row cannot reach ``kth_scores``."""
        # Defer to exact scoring for borderline pairs and products that may overflow or underflow.
        tolerance = (self.vectors.shape[1] + 2) * np.finfo(np.float32).eps
        is_safe = abs(np.log10(norms) + np.log10(self._longest)) < 280
        thresholds = np.where(
            is_safe, kth_scores / norms / self._longest - tolerance, -np.inf
        )
        return thresholds.astype(np.float32)

    def _candidates(
        self, query_idx, starts, widths, unit_queries, thresholds
    ) -> Iterator[np.ndarray]:
        """Yield the nodes' encoded (query, row) pairs, prefiltering shared nodes by threshold."""
        run_starts = find_run_starts(starts)
        query_counts = np.diff(run_starts, append=len(starts))
        # Sort by query so that a row found in several trees is scored once.
        unshared = run_starts[query_counts == 1][
            np.argsort(query_idx[run_starts[query_counts == 1]])
        ]
        for chunk in slice_by_size(widths[unshared], _PAIRS_AT_ONCE // 2):
            idx = unshared[chunk]
            node_rows = self._rows.take(expand_ranges(starts[idx], widths[idx]))
            yield encode_pairs(np.repeat(query_idx[idx], widths[idx]), node_rows)
        shared = run_starts[query_counts > 1], query_counts[query_counts > 1]
        for node_queries, node_rows in self._stacks(query_idx, starts, widths, *shared):
            cosines = (
                unit_queries.take(node_queries, axis=0)
                @ self._rough.take(node_rows, axis=0).mT
            )
            self.scored += cosines.size
            query_pos, row_pos = np.divmod(
                np.flatnonzero(cosines >= thresholds[node_queries, None]),
                node_rows.shape[1],
            )
            yield encode_pairs(
                node_queries.take(query_pos),
                node_rows[query_pos // node_queries.shape[1], row_pos],
            )

    def _stacks(
        self, query_idx, starts, widths, run_starts, query_counts
    ) -> Iterator[tuple]:
        """Batch similar-sized nodes into bounded query and row index matrices, one row per node.

        ``run_starts`` and ``query_counts`` give each node's offset and length in ``query_idx``.
        """
        starts = starts[run_starts]
        widths = widths[run_starts]
        order = np.argsort(encode_pairs(query_counts, widths))
        shapes = encode_pairs(query_counts, np.log2(widths).astype(int))[order]
        for start, end in pairwise([*find_run_starts(shapes).tolist(), len(order)]):
            group = order[start:end]
            num_queries = query_counts[group[-1]]
            width = widths[group[-1]]
            max_nodes = min(
                _STACKED_VECTORS // max(num_queries, width),
                _PAIRS_AT_ONCE // (num_queries * width),
            )
            for chunk in _make_slices(len(group), max(max_nodes, 1)):
                nodes = group[chunk, None]
                node_queries = query_idx.take(
                    run_starts[nodes] + np.arange(num_queries)
                )
                # Pad narrower nodes by repeating their last row.
                offsets = np.minimum(np.arange(widths[nodes[-1, 0]]), widths[nodes] - 1)
                node_rows = self._rows.take(starts[nodes] + offsets)
                for query_slice in _make_slices(num_queries, _VECTORS_AT_ONCE):
                    for row_slice in _make_slices(node_rows.shape[1], _VECTORS_AT_ONCE):
                        yield node_queries[:, query_slice], node_rows[:, row_slice]

    def _offer(
        self, queries, pairs: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Score pairs exactly and merge them into the top-k ``rows`` and ``scores`` in place."""
        query_idx, candidates = np.divmod(run_length_encode(np.sort(pairs))[0], 1 << 32)
        self.scored += len(query_idx)
        products = np.empty(len(query_idx))
        for chunk in _make_slices(len(query_idx), _VECTORS_AT_ONCE):
            # Unlike a matrix product, einsum sums every row the same way, so equal vectors tie.
            vectors = self.vectors.take(candidates[chunk], axis=0)
            products[chunk] = np.einsum(
                "ij,ij->i", vectors, queries.take(query_idx[chunk], axis=0)
            )
        eligible = np.flatnonzero(products >= scores[query_idx, -1])
        eligible = eligible[np.lexsort((-products[eligible], query_idx[eligible]))]
        for chunk in _make_slices(len(eligible), 1 + _PAIRS_AT_ONCE // rows.shape[1]):
            idx = eligible[chunk]
            _insert_candidates(
                query_idx[idx], candidates[idx], products[idx], rows, scores
            )


def _insert_candidates(
    query_idx, candidates, products, rows: np.ndarray, scores: np.ndarray
) -> None:
    """Insert new candidates into the top k. Input must be sorted by query, then best first."""
    top_rows = rows[query_idx]
    top_scores = scores[query_idx]
    k = rows.shape[1]
    is_new = (top_rows != candidates[:, None]).all(axis=1)
    wins_tie = (top_scores == products[:, None]) & (top_rows < candidates[:, None])
    ranks = ((top_scores > products[:, None]) | wins_tie).sum(axis=1)
    updated_queries, insert_counts = run_length_encode(query_idx[is_new])
    starts = np.arange(len(updated_queries)) * k
    positions = np.repeat(starts, insert_counts) + ranks[is_new]
    top_k_idx = (starts + np.cumsum(insert_counts) - insert_counts)[
        :, None
    ] + np.arange(k)
    rows[updated_queries] = np.insert(
        rows[updated_queries], positions, candidates[is_new]
    )[top_k_idx]
    scores[updated_queries] = np.insert(
        scores[updated_queries], positions, products[is_new]
    )[top_k_idx]


def _drop_excess_duplicates(shard: pa.Table, k: int) -> pa.Table:
    """Drop copies of a vector beyond the first ``k``, which hash identically and win ties."""
    vectors = to_matrix(shard["embedding"])
    order = np.argsort(vectors.sum(axis=1), kind="stable")
    group_ids = np.cumsum(
        [True, *(vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)]
    )
    excess = order[k:][group_ids[k:] == group_ids[:-k]]
    return (
        shard.take(np.delete(np.arange(len(shard)), excess)) if len(excess) else shard
    )


def _estimate_shard_top_k(k: int, num_shards: int) -> int:
    """Return a per-shard rank cutoff that covers each global top-k row with 99.5% probability."""
    prob, cdf = 1 / num_shards, 0.0
    for num_better in range(k):
        cdf += (
            math.comb(k - 1, num_better)
            * prob**num_better
            * (1 - prob) ** (k - 1 - num_better)
        )
        if cdf > 0.995:
            return num_better + 1
    return k


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    ).selectExpr("bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS width")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    exact inner product in double precision, and ties go to the smaller id. A query never matches
    its own id or a vector of a different dimension. Rows with a null id are excluded, as are
    vectors that are null, empty, zero or have a null or non-finite component. Duplicate ids count
    once, with their best score. If either input is empty, so is the result.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(
        settings.min_shards, math.ceil(vectors.count() / settings.shard_vectors)
    )
    num_blocks = max(1, math.ceil(queries.count() / settings.block_queries))
    recall_k = _estimate_shard_top_k(k, num_shards)

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replicated = df.distinct().selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {num_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )
        keys = "width", "shard", "block"
        return replicated.repartition(get_parallelism(df.sparkSession), *keys).groupBy(
            *keys
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty_ids = np.empty(0, np.int64)
        results = [
            pa.table({"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)})
        ]
        if not len(shard) or not len(block):
            return results[0]
        shard = _drop_excess_duplicates(shard.sort_by("vec_id"), k + 1)
        forest = PrefixForest(
            to_matrix(shard["embedding"]).astype(np.float64), settings
        )
        # Larger batches share more nodes, but their range arrays must stay smaller than the trees.
        batch_size = max(_MIN_QUERIES_PER_BATCH, len(shard) // 4)
        for batch in block.to_batches(batch_size):
            # Fetch one extra neighbour, as the results may include the query's own row.
            query_vectors = to_matrix(batch["embedding"]).astype(np.float64)
            rows, scores = forest.search(query_vectors, k + 1, recall_k + 1)
            query_idx, ranks = np.nonzero(rows >= 0)
            matches = (
                shard["vec_id"].take(rows[query_idx, ranks]),
                scores[query_idx, ranks],
            )
            results.append(
                pa.table([batch["vec_id"].take(query_idx), *matches], results[0].schema)
            )
        return pa.concat_tables(results).combine_chunks()

    matches = (
        replicate_and_group(vectors, "shard", num_shards, "block", num_blocks)
        .cogroup(replicate_and_group(queries, "block", num_blocks, "shard", num_shards))
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        .filter("query_id != vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_k_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")

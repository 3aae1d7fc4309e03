"""Compare prefix forest search results against brute-force search."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import prefix_forest, queries
from shelfrank.llm.prefix_forest import (
    ForestSettings,
    PrefixForest,
    find_nearest_neighbours,
)
from tests.comparison import make_df, collect_sorted
from tests.llm.corpora import read_rows, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def check_neighbours_and_get_recall(
    results: list[tuple], vectors: dict, query_ids: list[int], k: int
) -> float:
    """Assert that each query has k sorted neighbours with correct scores, and return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, neighbour_id, score in results:
        assert rank == len(neighbours_by_query[query_id]) + 1
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-11
        )
        neighbours_by_query[query_id].append((-score, neighbour_id))
    assert sorted(neighbours_by_query) == sorted(query_ids)
    for query_id, entries in neighbours_by_query.items():
        assert entries == sorted(set(entries)) and len(entries) == k
        ranked = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            set(ranked[ranked != query_id][:k])
            & {neighbour_id for _, neighbour_id in entries}
        )
    return hits / len(results)


def test_embedding_neighbours_meet_recall_target(spark, corpus):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(corpus, "embeddings")
    }
    results = collect_sorted(queries.embedding_neighbours(spark, corpus))
    assert (
        check_neighbours_and_get_recall(
            results, vectors, [n for n in vectors if n % 20 == 0], 20
        )
        > 0.93
    )


def test_recall_with_varying_norms_and_duplicates_across_tiles(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = 2 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_embeddings_df(spark, list(vectors.items()))
    settings = ForestSettings(shard_vectors=400, block_queries=25)
    results = collect_sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, settings
        )
    )
    assert (
        check_neighbours_and_get_recall(results, vectors, list(range(0, 3000, 50)), 10)
        > 0.93
    )


def test_clustered_vectors_reach_high_recall_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(400, 32)), 25, axis=0) + rng.normal(
        0, 0.3, (10_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors, ForestSettings())
    query_vectors = vectors[::100]
    _, scores = forest.search(query_vectors, 10, 10)
    assert (
        scores >= np.sort(query_vectors @ vectors.T)[:, -10, None] - 1e-12
    ).mean() > 0.95
    assert forest.scored < 0.01 * len(query_vectors) * len(vectors)


def reference_prefix_search(
    vectors, query, k: int, settings: ForestSettings
) -> list[int]:
    """Shorten one query's hash prefix bit by bit, ranking the vectors that match it in any tree."""
    shape = settings.trees, len(query) + 1, prefix_forest.HASH_BITS
    planes = np.random.default_rng(settings.seed).standard_normal(shape)[:, :, ::-1]
    norms = np.linalg.norm(vectors, axis=1)
    scores = (vectors * query).sum(axis=1)
    augmented = np.column_stack([vectors, np.sqrt(norms.max() ** 2 - norms**2)])
    bit_matches = (augmented @ planes > 0) == (np.append(query, 0) @ planes > 0)[
        :, None
    ]
    prefix_lengths = bit_matches.cumprod(axis=2).sum(axis=2).max(axis=0)
    for depth in range(prefix_lengths.max(), -1, -1):
        top_k = sorted(
            np.flatnonzero(prefix_lengths >= depth), key=lambda row: -scores[row]
        )[:k]
        cosine = (
            scores[top_k[-1]] / np.linalg.norm(query) / norms.max()
            if len(top_k) == k
            else -1
        )
        collision_prob = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        if (1 - collision_prob**depth) ** settings.trees <= 1 - settings.recall:
            break
    return top_k


@pytest.mark.parametrize("noise", [0, 1e-9, 1])
def test_batched_search_matches_single_query_reference(monkeypatch, noise):
    monkeypatch.setattr(prefix_forest, "_PAIRS_AT_ONCE", 200)
    monkeypatch.setattr(prefix_forest, "_VECTORS_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    settings = ForestSettings(recall=0.7, trees=8)
    vectors = rng.integers(1, 3, (400, 5)) * rng.choice([-1, 1], (400, 5))
    vectors[::5] = vectors[0]
    vectors = vectors + rng.normal(0, noise, vectors.shape)
    rows, _ = PrefixForest(vectors, settings).search(vectors[:60], 6, 6)
    assert rows.tolist() == [
        reference_prefix_search(vectors, query, 6, settings) for query in vectors[:60]
    ]


def test_wide_searches_score_few_pairs_individually(monkeypatch):
    pair_counts, einsum = [], np.einsum

    def einsum_spy(subscripts, operand, *args, **kwargs):
        pair_counts.append(len(operand))
        return einsum(subscripts, operand, *args, **kwargs)

    monkeypatch.setattr(np, "einsum", einsum_spy)
    vectors = np.random.default_rng(3).normal(size=(4000, 32))
    forest = PrefixForest(vectors, ForestSettings())
    forest.search(vectors[:1000], 10, 10)
    assert sum(pair_counts) < 0.2 * forest.scored


def test_drop_excess_duplicates_keeps_first_occurrences():
    embeddings = [
        [1.0, 2.0],
        [5.0, 0.0],
        [1.0, 2.0],
        [1.0, 2.0],
        [1.0, 2.0],
        [2.0, 1.0],
    ]
    shard = pa.table({"vec_id": range(6), "embedding": embeddings})
    assert prefix_forest._drop_excess_duplicates(shard, 2)["vec_id"].to_pylist() == [
        0,
        1,
        2,
        5,
    ]
    assert prefix_forest._drop_excess_duplicates(shard, 9) == shard


def test_duplicate_vectors_return_smallest_ids_excluding_self(spark):
    duplicates_df = make_embeddings_df(
        spark, [(n // 2, [1.0, 2.0]) for n in range(100)]
    )
    neighbours_df = find_nearest_neighbours(
        duplicates_df, duplicates_df, 2, ForestSettings(min_shards=1)
    )
    assert [row[2] for row in collect_sorted(neighbours_df)] == [1, 2, 0, 2] + [
        0,
        1,
    ] * 48


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 1]),
        (2, [2, 1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    vectors_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 6), (None, [9, 9])]
    )
    results = collect_sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4"), 5
        )
    )
    assert results == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_empty_input_returns_no_neighbours(spark):
    single_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_nearest_neighbours(empty_df, single_df, 3).isEmpty()
        and find_nearest_neighbours(single_df, empty_df, 3).isEmpty()
    )

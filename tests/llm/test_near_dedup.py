"""Test MinHash estimates against exact similarity, and clusters against all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfrank.llm import near_dedup, queries
from shelfrank.llm.dart_minhash import WeightedSets, compute_signatures
from shelfrank.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from shelfrank.llm.text import ROW_BITS
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    read_rows,
)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles, postings = {}, defaultdict(list)
    for doc_id, text in rows:
        words = re.findall(r"[^ \x09-\x0D]+", (text or "").lower())
        shingles[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))
        )
        for shingle in shingles[doc_id]:
            postings[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    distinct_postings = set(map(tuple, postings.values()))
    for a, b in {pair for ids in distinct_postings for pair in combinations(ids, 2)}:
        if (
            5 * (shingles[a] & shingles[b]).total()
            >= 4 * (shingles[a] | shingles[b]).total()
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted((n, min(ids), len(ids), n == min(ids)) for n, ids in clusters.items())


def make_weighted_sets(*vectors: np.ndarray) -> WeightedSets:
    rows, elements = np.nonzero(vectors)
    keys = rows.astype(np.uint64) << 64 - ROW_BITS | elements.astype(np.uint64)
    return WeightedSets(keys, np.array(vectors)[rows, elements])


@pytest.mark.parametrize("scale", [0.3, 1, 1000])
@pytest.mark.parametrize("elements", [8, 500])
def test_signatures_estimate_weighted_jaccard_similarity(scale, elements):
    rng = np.random.default_rng(elements)
    left = scale * rng.exponential(size=elements)
    right = left * rng.choice([0, 0.5, 1, 1, 3], elements)
    left_signature, right_signature = compute_signatures(
        make_weighted_sets(left, right), 2048
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.035
    )
    assert (
        compute_signatures(make_weighted_sets(right), 2048)[0] == right_signature
    ).all()


def test_corpus_clusters_match_brute_force(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus, "documents")]
    assert collect_sorted(
        queries.near_duplicates(spark, corpus)
    ) == brute_force_clusters(rows)


def test_clusters_transitive_borderline_and_edge_cases_in_small_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "CHUNK_DOCUMENTS", 4)
    rng = random.Random(0)
    base, prefix, long_text, *chain = (
        random_text(rng, length) for length in (200, 60, 50_000, 150)
    )
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 500),
        base.upper(),
    ]
    texts += [replace_random_words(rng, base, rng.randint(1, 7)) for _ in range(80)]
    texts += [f"{prefix} {random_text(rng, rng.randint(1, 40))}" for _ in range(60)]
    texts += ["again " * n for n in (50, 55, 200)]
    rng.shuffle(texts)
    rows = [((n - 99) * 2**40, text) for n, text in enumerate(texts)]
    assert collect_sorted(
        find_near_duplicate_clusters(make_documents_df(spark, rows))
    ) == brute_force_clusters(rows)


def test_large_cluster_requires_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.selectExpr("explode(partners)").count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rng = random.Random(1)
    base = random_text(rng, 200)
    rows = [(n, replace_random_words(rng, base, n % 2)) for n in range(3000)]
    clusters_df = find_near_duplicate_clusters(make_documents_df(spark, rows))
    assert collect_sorted(clusters_df.select("class_id", "class_size").distinct()) == [
        (0, 3000)
    ]
    assert sum(candidate_counts) < 2 * len(rows)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    expected_rows = [(1, "a b"), (3, None), (5, "c"), (6, "alone"), (None, "a b")]
    df = make_documents_df(
        spark, [*expected_rows, (1, "a b"), (2, "A  B"), (4, ""), (5, "same id")]
    )
    result_df = drop_near_duplicates(df)
    assert result_df.columns == df.columns and collect_sorted(
        result_df
    ) == collect_sorted(make_documents_df(spark, expected_rows))


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(make_documents_df(spark, [])).isEmpty()

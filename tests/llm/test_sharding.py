"""Shards must be balanced, numbered contiguously, and cut far fewer edges than random assignment."""

import random
import zlib
from collections import defaultdict

import pytest

from shelfrank.llm import queries
from shelfrank.llm.sharding import ShardSettings, assign_shards
from tests.comparison import make_df, collect_sorted
from tests.llm.corpora import read_rows, with_conflicting_columns


def shard(spark, sizes, edges, settings):
    documents_df = with_conflicting_columns(
        make_df(spark, sizes, "doc_id bigint, size bigint")
    )
    return assign_shards(
        documents_df, make_df(spark, edges, "a bigint, b bigint"), settings
    )


def check_shard_assignments(rows, num_shards: int, tolerance: float) -> dict[int, int]:
    """Assert that slots are contiguous and sizes are balanced, and return each document's shard."""
    mean_size = sum(row.size for row in rows) / num_shards
    for shard_id in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard_id]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            mean_size, rel=tolerance
        )
    return {row.doc_id: row.shard for row in rows}


def test_duplicate_texts_share_a_shard(spark, corpus):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(corpus, "documents")
    }
    rows = queries.document_shards(spark, corpus).collect()
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "bytes", None) for n, text in texts.items()
    ]
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(expected)
    shards_by_text = defaultdict(set)
    for doc_id, shard_id in check_shard_assignments(rows, 24, 0.011).items():
        shards_by_text[texts[doc_id]].add(shard_id)
    assert len(shards_by_text) < len(texts) and all(
        len(shard_ids) == 1 for shard_ids in shards_by_text.values()
    )


def test_communities_are_colocated_when_all_shards_are_full(spark):
    rng = random.Random(0)
    edges = [(n, n - n % 40 + rng.randrange(40)) for n in range(1600) for _ in range(6)]
    sizes = [(n, rng.randint(50, 150)) for n in range(1600)]
    shard_by_doc = check_shard_assignments(
        shard(spark, sizes, edges, ShardSettings(4, 0.05)).collect(), 4, 0.05
    )
    # Random assignment would cut 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.2 * len(edges)


def test_oversized_component_fills_a_shard_without_exceeding_capacity(spark):
    edges = [(0, n) for n in range(1, 1000)] + [
        (n, n + 1) for n in range(1000, 1400, 2)
    ]
    rows = shard(
        spark, [(n, 10) for n in range(3000)], edges, ShardSettings(10)
    ).collect()
    shard_by_doc = check_shard_assignments(rows, 10, 0.011)
    assert all(shard_by_doc[a] == shard_by_doc[b] for a, b in edges[999:])
    assert sum(shard_by_doc[n] == shard_by_doc[0] for n in range(1000)) > 230


def test_assignment_is_deterministic_for_edge_case_inputs(spark):
    sizes = [(1, 5), (1, 5), (2, None), (3, 0), (4, 10**12), (None, 5)]
    edges = [(1, 2), (2, 1), (1, 2), (3, 3), (3, None), (4, 99)]
    forward_df, reversed_df = (
        shard(spark, rows, edges, ShardSettings(3)).select(
            "doc_id", "shard", "slot", "rank"
        )
        for rows in (sizes, sizes[::-1])
    )
    actual = collect_sorted(forward_df)
    assert actual == collect_sorted(reversed_df)
    assert [row[0] for row in actual] == [1, 1, 2, 3, 4] and actual[0][3] == "extra"
    assert actual[0][1] == actual[1][1] == actual[2][1] != actual[4][1]
    assert len({row[1:3] for row in actual}) == 5


def test_empty_input_returns_no_rows(spark):
    assert shard(spark, [], [], ShardSettings(3)).isEmpty()

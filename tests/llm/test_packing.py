"""Test sequence packing against whole-text tokenization and naive best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import packing, queries
from tests.comparison import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.BYTE_TOKENIZER_FILE)


def expected_pieces(
    tokenizer_path: str, rows: list[tuple], capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            pieces.append((doc_id, piece_index, start, end - start, token_bytes))
    return sorted(pieces)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    return sorted(loads)


def check_contiguous_loads(placements) -> list[int]:
    """Check (sequence, offset, length) placements for gaps and overlaps; return sorted loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_slot_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (s.first_sequence + sequence, s.first_offset + i * s.length, s.length)
        for s in packing.plan_slots(histogram, 24)
        for sequence in range(s.sequences)
        for i in range(s.per_sequence)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert check_contiguous_loads(placements) == best_fit_loads(
        list(Counter(histogram).elements()), 24
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.plan_slots({9: 1}, 8)


def test_corpus_packing_matches_best_fit_decreasing(spark, corpus, path):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus, "documents")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(path, rows, 2048)
    ]
    packed = collect_sorted(queries.packed_pieces(spark, corpus))
    assert [row[:5] for row in packed] == expected
    loads = check_contiguous_loads((*row[5:], row[3]) for row in packed)
    assert loads == best_fit_loads([row[3] for row in packed], 2048)


def test_packing_round_trips_edge_case_long_and_duplicate_texts(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(0), 30_000),
        *(" a" * n for n in (62, 63, 64, 127)),
    ]
    rows = [*enumerate(texts), (5, texts[5])]
    pieces_df = packing.tokenize_pieces(
        make_documents_df(spark, [*rows, (None, "no id")]), path, 64
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces_df), 64)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.filter("rank = 'extra'").collect()
    ]
    assert sorted(actual) == expected_pieces(path, rows, 64)
    assert max(map(len, sequences.values())) == 4 * 64


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(n, 0, 3 if n % 4 else n % 10 + 1) for n in range(3000)]
    pieces_df = make_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packed = collect_sorted(packing.pack_pieces(pieces_df, 10))
    assert collect_sorted(packing.pack_pieces(pieces_df.repartition(3), 10)) == packed
    assert max(check_contiguous_loads((*row[3:], row[2]) for row in packed)) == 10


def test_empty_input_returns_no_pieces(spark, path):
    assert packing.pack_pieces(
        packing.tokenize_pieces(make_documents_df(spark, []), path, 8), 8
    ).isEmpty()

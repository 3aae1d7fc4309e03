"""Test the trie, lattice and codec against brute force and the SentencePiece library."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfrank.llm import queries
from shelfrank.llm.lattice import Lattice
from shelfrank.llm.piece_codec import decode, encode, encode_and_decode
from shelfrank.llm.trie import DoubleArrayTrie
from shelfrank.llm.vocabulary import Vocabulary
from tests.comparison import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text, read_rows
from tests.llm.segmentations import enumerate_segmentations, write_unigram_model


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.text("ab\0é", min_size=1, max_size=5)), st.text("ab\0éz", max_size=30)
)
def test_trie_finds_all_key_occurrences(keys, text):
    entries = {key.encode(): n for n, key in enumerate(sorted(keys))}
    data = text.encode() + b"\xff"
    matches = DoubleArrayTrie(entries).matches(np.frombuffer(data, np.uint8))
    actual = {
        (start, size, n)
        for size, hits in enumerate(matches, 1)
        for start, n in zip(*hits)
    }
    assert actual == {
        (start, len(key), n)
        for key, n in entries.items()
        for start in range(len(data))
        if data.startswith(key, start)
    }


def test_viterbi_and_forward_backward_match_brute_force(vocabulary):
    words = [" the", " unbeliev", "  ü🦜x", "", "▁", " aaaaaaa"]
    lattice = Lattice(vocabulary, pa.array(words))
    scores = vocabulary.scores
    best_paths = lattice.best_pieces(scores).to_pylist()
    marginals = lattice.log_marginals(scores)
    expected_counts = np.zeros(len(scores))
    for word_count, (word, pieces, marginal) in enumerate(
        zip(words, best_paths, marginals), 1
    ):
        path_scores = {
            path: scores[list(path)].sum()
            for path in enumerate_segmentations(vocabulary, word)
        }
        assert path_scores[tuple(pieces)] == pytest.approx(max(path_scores.values()))
        assert marginal == pytest.approx(
            np.logaddexp.reduce(list(path_scores.values()))
        )
        for path, score in path_scores.items():
            for piece, piece_count in Counter(path).items():
                expected_counts[piece] += (
                    word_count * piece_count * np.exp(score - marginal)
                )
    np.testing.assert_allclose(
        lattice.expected_uses(scores, np.arange(1, 7)), expected_counts
    )


def test_token_ids_match_sentencepiece_unigram_encoder(
    spark, corpus, tokenizer_dir, tmp_path
):
    model_path = write_unigram_model(
        tokenizer_dir / queries.SENTENCEPIECE_MODEL_FILE, tmp_path
    )
    texts = [row["text"] for row in read_rows(corpus, "documents")[:100]]
    texts += [text for text in EDGE_CASE_TEXTS[1:-1] if "▁" not in text]
    ids_col = encode("text", Vocabulary.load(model_path))
    actual = collect_sorted(
        make_documents_df(spark, list(enumerate(texts))).select("doc_id", ids_col)
    )
    expected = SentencePieceProcessor(model_file=model_path).encode(texts)
    # Ignore order: permutations of the same pieces tie, and SentencePiece's rounding picks one.
    assert [sorted(ids) for _, ids in actual] == [sorted(ids) for ids in expected]


def test_codec_round_trips_edge_case_long_and_duplicate_texts(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(0), 100_000, "cc")]),
        (5, "x"),
        (None, "y"),
    ]
    df = make_documents_df(spark, rows).withColumn("ids", encode("text", vocabulary))
    decoded_df = df.select("doc_id", decode("ids", vocabulary))
    assert collect_sorted(decoded_df) == collect_sorted(df.select("doc_id", "text"))
    assert collect_sorted(df.filter("doc_id < 2").select("ids")) == [(None,), ([],)]
    assert (
        make_documents_df(spark, [])
        .select(decode(encode("text", vocabulary), vocabulary))
        .isEmpty()
    )


def test_batches_without_new_words_encode_consistently(spark, vocabulary, configure):
    df = (
        make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS * 2)))
        .select("doc_id", "text")
        .coalesce(1)
    )
    expected = collect_sorted(df.select("*", encode("text", vocabulary), "text"))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    assert collect_sorted(encode_and_decode(df, vocabulary)) == expected
    assert encode_and_decode(df.limit(0), vocabulary).isEmpty()


def test_codec_round_trips_corpus(spark, corpus):
    result_df = queries.encoded_documents(spark, corpus).select(
        "doc_id", "decoded", "round_trip"
    )
    expected = [
        (row["doc_id"], row["text"], True) for row in read_rows(corpus, "documents")
    ]
    assert collect_sorted(result_df) == sorted(expected)


def test_invalid_ids_decode_to_replacement_characters(spark, vocabulary):
    # The malformed token ID lists are synthetic.
    letter_id = int(vocabulary.byte_ids[ord("A")])
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    id_lists = [[1, letter_id, None, 2], [lead_byte_id], [letter_id, -1, 10**6]]
    df = make_df(spark, list(enumerate(id_lists)), "n int, ids array<int>")
    actual = collect_sorted(df.select("n", decode("ids", vocabulary)))
    assert actual == list(enumerate(["A", "�", "A ⁇  ⁇ "]))


def test_oov_character_maps_to_unknown_id_without_byte_fallback(vocabulary):
    no_byte_vocab = replace(vocabulary, byte_ids=vocabulary.byte_ids[:0])
    actual = Lattice(no_byte_vocab, pa.array(["\U0010ffff" * 2])).best_pieces(
        no_byte_vocab.scores
    )
    assert actual.to_pylist() == [[no_byte_vocab.unknown_id] * 2]

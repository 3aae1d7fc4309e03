"""Test document likelihoods against reference word counts and brute-force segmentation."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfrank.llm import likelihood, queries
from shelfrank.llm.likelihood import score_documents
from tests.comparison import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text, read_rows
from tests.llm.segmentations import enumerate_segmentations


def counted(rows: list[tuple]) -> list[tuple]:
    """Score (doc_id, text, held_out) rows using a word unigram model with add-0.5 smoothing."""
    lowercased = ((text or "").encode().lower() for _, text, _ in rows)
    tokenized = [[*re.findall(rb"[^ \x09-\x0D]+", text), None] for text in lowercased]
    counts = Counter(
        token for row, tokens in zip(rows, tokenized) if not row[2] for token in tokens
    )
    total = counts.total()
    denominator = total + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            log_prob,
        )
        for (doc_id, _, held_out), tokens in zip(rows, tokenized)
        for log_prob in [
            sum(math.log10((counts[token] + 0.5) / denominator) for token in tokens)
        ]
    ]
    return [(*row[:-1], pytest.approx(row[-1], rel=1e-10)) for row in sorted(expected)]


def test_corpus_scores_match_reference(spark, corpus):
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1)
        for row in read_rows(corpus, "documents")
    ]
    scored_df = queries.document_likelihoods(spark, corpus)
    assert [row[:6] for row in collect_sorted(scored_df)] == counted(rows)
    learned, prior = (
        scored_df.filter("held_out")
        .agg(F.sum("score"), F.sum("vocabulary_score"))
        .first()
    )
    assert 0.8 * prior < learned < 0


@pytest.mark.parametrize("common_words", [0, 30])
def test_scores_edge_case_rows_with_rare_words(
    spark, vocabulary, monkeypatch, common_words
):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", common_words)
    texts = [
        *EDGE_CASE_TEXTS,
        "É é X",
        random_text(random.Random(0), 50_000),
        random_text(random.Random(1), 500),
    ]
    rows = [*enumerate(texts), (8, texts[8]), (8, "same id")]
    df = make_documents_df(spark, [*rows, (None, "no id")])
    actual = collect_sorted(score_documents(df, vocabulary, expr("doc_id % 3 = 0")))
    assert [row[:6] for row in actual] == counted(
        [(n, text, n % 3 == 0) for n, text in rows]
    )
    assert all(-math.inf < score < 0 for row in actual for score in row[6:])


def test_scores_marginalize_over_all_segmentations(spark, vocabulary):
    def score_paths(text: str, scores: np.ndarray) -> dict:
        return {
            p: scores[[*p, -1]].sum() for p in enumerate_segmentations(vocabulary, text)
        }

    def log_marginal(text: str, scores: np.ndarray) -> float:
        return np.logaddexp.reduce(list(score_paths(text, scores).values()))

    prior = np.append(vocabulary.scores, -math.log(len(vocabulary.scores)))
    prior -= np.logaddexp.reduce(prior)
    counts = likelihood.PRIOR_PIECES * np.exp(prior)
    log_total = log_marginal(" to sea", prior)
    for path, score in score_paths(" to sea", prior).items():
        np.add.at(counts, [*path, -1], np.exp(score - log_total))
    learned = np.log(np.maximum(counts, 1e-300) / counts.sum())

    df = make_documents_df(spark, [(1, "To  sea"), (2, "seat\n🦜 to")])
    actual = collect_sorted(score_documents(df, vocabulary, expr("doc_id = 2")))
    for row, text in zip(actual, [" to sea", " seat 🦜 to"], strict=True):
        expected = [
            log_marginal(text, scores) / math.log(10) for scores in (learned, prior)
        ]
        assert list(row[6:]) == pytest.approx(expected)


def test_falls_back_to_vocabulary_scores_without_training_rows(spark, vocabulary):
    [row] = score_documents(
        make_documents_df(spark, [(1, "a b")]), vocabulary, lit(True)
    ).collect()
    assert [row[:6]] == counted([(1, "a b", True)])
    assert row.score == pytest.approx(row.vocabulary_score)
    assert score_documents(
        make_documents_df(spark, []), vocabulary, lit(False)
    ).isEmpty()

"""Test the language classifier on held-out texts and its components against their definitions."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import queries
from shelfrank.llm.ftrl import fit_temperature, log_softmax
from shelfrank.llm.language import (
    LanguageSettings,
    fit_language_model,
    filter_by_language,
)
from shelfrank.llm.ngrams import count_ngrams, compute_idf
from tests.comparison import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    random_text,
    read_rows,
    with_conflicting_columns,
)


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string, lang string")
    )


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.identify("text")
    )
    return [tuple(prediction) for _, prediction in collect_sorted(predictions_df)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["aa"] * 900 + ["bb"] * 200 + ["cc"] * 6
    rows = [
        (n, random_text(rng, 40, language), language)
        for n, language in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, "no id", "dd"),
        (-1, None, "ee"),
        (-2, "12", "ff"),
        (-3, "x", None),
    ]
    return fit_language_model(
        make_labelled_df(spark, rows), LanguageSettings(sample_rows=200)
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus, "documents")}
    predictions = queries.document_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_learns_rare_language_from_small_sample(spark, model):
    rng = random.Random(1)
    labels = list(SYLLABLES) * 20
    predictions = predict_languages(
        spark, model, [random_text(rng, 15, language).upper() for language in labels]
    )
    assert model.languages == list(SYLLABLES)
    assert [language for language, _ in predictions] == labels


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(2)
    [(language, _)] = predict_languages(
        spark, model, [random_text(rng, 300, "aa") + random_text(rng, 200_000, "bb")]
    )
    assert language == "bb"


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    for text, (language, score) in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS)
    ):
        assert (language != "und") == (score > 0) == any(map(str.isalpha, text or ""))
        assert 0 <= score <= 1


def test_filter_keeps_matching_rows_unchanged(spark, model):
    rng = random.Random(3)
    aa_text = random_text(rng, 30, "aa")
    bb_text = random_text(rng, 30, "bb")
    df = make_documents_df(
        spark, [(1, aa_text), (1, aa_text), (None, bb_text), (3, None), (4, "404")]
    )
    assert collect_sorted(filter_by_language(df, model)) == collect_sorted(
        df.filter("length(text) > 3")
    )
    assert collect_sorted(
        filter_by_language(df, model, languages=["aa"]).select("doc_id")
    ) == [(1,), (1,)]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert predict_languages(spark, empty_model, ["words", None]) == [("und", 0.0)] * 2
    assert (
        filter_by_language(
            make_documents_df(spark, [(1, "words"), (2, "1")]), empty_model
        ).count()
        == 1
    )


def test_ngram_counts_and_idf_match_reference(spark):
    texts = ["Abab, ba!", "ba", None]
    expected_counts = Counter(
        ngram
        for start in range(11)
        for size in (1, 2, 3)
        if (ngram := "  abab  ba   "[start : start + size]).strip()
    )
    rows, features, counts = count_ngrams(pa.array(texts), 3)
    assert sorted(counts[rows == 0]) == sorted(expected_counts.values())
    idf = compute_idf(make_documents_df(spark, list(enumerate(texts))), 3)
    for feature, doc_freq in Counter(features).items():
        assert idf[feature] == pytest.approx(1 + np.log(4 / (1 + doc_freq)))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 4))
    labels = (np.exp(log_softmax(logits)).cumsum(axis=1) < rng.random((20_000, 1))).sum(
        axis=1
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)

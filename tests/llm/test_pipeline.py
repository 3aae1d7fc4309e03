"""Test that each corpus pipeline stage removes exactly the content it targets."""

import random

import pytest

import corpus_pipeline
from shelfrank.sources.scratch import materialize
from tests.comparison import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_pipeline_stages(spark, rows: list[tuple]) -> list[list]:
    df = with_conflicting_columns(
        make_df(
            spark, [(*row, None, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
        )
    )
    input_dtypes, outputs = df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, ""))
        outputs.append(df.collect())
    return outputs


def test_each_stage_removes_expected_documents(spark):
    rng = random.Random(0)
    clean_rows = [
        (n, random_text(rng, 80, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    footer = random_text(rng, 12)
    body = random_text(rng, 3000)
    dirty_rows = [
        (100, "404 - 500", "aa"),
        (101, None, None),
        (102, replace_random_words(rng, clean_rows[0][1], 1), None),
        (103, f"{body}\n{footer}", "aa"),
        (104, f"{footer}\n{random_text(rng, 50)}", "aa"),
        (105, clean_rows[2][1].replace(" ", "\n", 20), "aa"),
    ]
    filtered, line_deduped, near_deduped, pieces = run_pipeline_stages(
        spark, [*clean_rows, *dirty_rows, clean_rows[4]]
    )
    for stage_rows, extra_ids in zip(
        (filtered, line_deduped, near_deduped),
        ([4, 102, 103, 104, 105], [4, 103, 104, 105], [103, 104]),
    ):
        assert sorted(row.doc_id for row in stage_rows) == sorted(
            [*range(60), *extra_ids]
        )
    texts = {
        row.doc_id: row.text for row in near_deduped if row.n_chars == len(row.text)
    }
    assert all(texts[n] == text for n, text, _ in clean_rows)
    assert footer in texts[103] and footer not in texts[104]
    assert {row.doc_id for row in pieces} == set(texts) and len(pieces) > len(texts)
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in pieces
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_unlabelled_input_keeps_texts_with_letters(spark, texts):
    rows = [(n, text, None) for n, text in enumerate(texts)] + [
        (None, t, None) for t in texts
    ]
    expected_ids = {
        n for n, text in enumerate(texts) if any(map(str.isalpha, text or ""))
    }
    assert {row.doc_id for row in run_pipeline_stages(spark, rows)[-1]} == expected_ids


def test_pipeline_retains_most_documents_with_high_packing_efficiency(
    spark, sample_shop
):
    metrics = (
        "count(DISTINCT doc_id)",
        "sum(length) / count(DISTINCT sequence_id) / 2048",
    )
    doc_count, fill_ratio = (
        corpus_pipeline.run_pipeline(spark, sample_shop).selectExpr(*metrics).first()
    )
    assert 160 < doc_count < 190 and fill_ratio > 0.97

"""Test that streaming deduplication matches SQL across batches, restarts and hash collisions."""

import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.llm import exact_dedup, queries
from shelfrank.llm.exact_dedup import stream_exact_duplicates
from shelfrank.llm.queries_sql import EXACT_DUPLICATES_SQL
from shelfrank.streaming.runner import Pace
from tests.comparison import assert_same_rows, collect_sorted, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, write_documents

TEXTS = [*EDGE_CASE_TEXTS, "long " * 300_000, "long " * 300_000 + "!", "X", "x "]
ROWS = [(n * 7 % 100, TEXTS[n % len(TEXTS)] if n % 3 else "common") for n in range(100)]


def test_corpus_duplicates_match_sql(spark, corpus):
    assert_same_rows(
        queries.exact_duplicates(spark, corpus), run_sql(corpus, EXACT_DUPLICATES_SQL)
    )


@pytest.mark.parametrize("digest_bytes", [16, 0])
def test_handles_restarts_and_hash_collisions(
    spark, tmp_path, monkeypatch, digest_bytes
):
    input_dir = tmp_path / "documents.parquet"

    def run_stream():
        return stream_exact_duplicates(
            spark, str(input_dir), str(tmp_path / "out"), Pace(1), digest_bytes
        )

    def inject_failure(*_):
        raise RuntimeError("stopped by the test")

    write_documents(input_dir / "first part 100%.parquet", ROWS[:40])
    run_stream()
    write_documents(input_dir / "second.parquet", [*ROWS[38:], (None, "common")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(exact_dedup, "_check_hits", inject_failure)
        run_stream()
    assert_same_rows(run_stream(), run_sql(str(tmp_path), EXACT_DUPLICATES_SQL))


def test_state_stores_first_row_locator_without_text(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    for name, rows in [
        ("a", [(9, "other"), (5, "same")]),
        ("b", [(1, "same"), (7, "same")]),
    ]:
        write_documents(input_dir / f"{name}.parquet", rows)
        stream_exact_duplicates(spark, str(input_dir), str(output_dir))
    assert (
        "RocksDBStateStoreProvider" in (output_dir / "checkpoint/offsets/1").read_text()
    )
    state_df = spark.read.load(str(output_dir / "checkpoint"), "statestore").select(
        "value.min.*"
    )
    assert state_df.columns == ["since", "doc_id", "file", "row"]
    locators_df = state_df.selectExpr("doc_id", "substring_index(file, '/', -1)", "row")
    assert collect_sorted(locators_df) == [(5, "a.parquet", 1), (9, "a.parquet", 0)]


def test_empty_directory_and_empty_file_return_no_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    assert stream_exact_duplicates(spark, str(input_dir), output_dir).isEmpty()
    write_documents(input_dir / "empty.parquet", [])
    assert stream_exact_duplicates(spark, str(input_dir), output_dir).isEmpty()

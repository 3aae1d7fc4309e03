"""Test the line similarity join against brute-force comparison with all earlier lines."""

import random
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import line_dedup, line_sets, queries
from shelfrank.llm.counters import TokenCountSketch
from shelfrank.llm.line_dedup import (
    LineDedupSettings,
    deduplicate_lines,
    drop_duplicate_lines,
)
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    read_rows,
)


def check(result_df, rows: list[tuple], threshold: str = "0.8") -> None:
    num, den = Fraction(threshold).as_integer_ratio()
    seen_lines, matches = [], defaultdict(dict)
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate((text or "").split("\n")):
            if words := set(re.findall(r"[^ \x09-\x0D]+", line)):
                similar_ids = {
                    other_id
                    for other_id, other in seen_lines
                    if len(words & other) * (num + den)
                    >= (len(words) + len(other)) * num
                }
                matches[doc_id] |= {line_number: similar_ids} if similar_ids else {}
                seen_lines.append((doc_id, words))
    assert any(matches.values())
    for (doc_id, text), row in zip(
        sorted(rows), result_df.sort("doc_id").collect(), strict=True
    ):
        lines, removed = [] if text is None else text.split("\n"), matches[doc_id]
        expected_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        assert row[:4] == (doc_id, expected_text, len(removed), list(removed))
        assert all(
            other_id in removed[n] for n, other_id in zip(removed, row.earlier_doc_ids)
        )


@pytest.fixture
def candidates(monkeypatch) -> list[int]:
    """Record how many candidate pairs each round verifies."""
    counts, original_verify = [], line_dedup._verify

    def verify_spy(pairs_df, *args):
        counts.append(pairs_df.filter("NOT unfinished").count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    return counts


def test_corpus_line_dedup_matches_brute_force(spark, sample_shop):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_shop, "documents")]
    check(queries.line_deduplicated_texts(spark, sample_shop), rows)


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_near_threshold_lines_with_chunked_postings(
    spark, monkeypatch, candidates, threshold
):
    monkeypatch.setattr(line_dedup, "CHUNK_LINES", 12)
    monkeypatch.setattr(line_dedup, "QUOTA_GROWTH", 4)
    rng = random.Random(0)
    words = [f"w{n}" for n in range(16)]
    long_line = " ".join(f"v{n}" for n in range(400))
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(900)]
    lines += [
        replace_random_words(rng, long_line, rng.randint(15, 90)) for _ in range(100)
    ]
    rng.shuffle(lines)
    rows = [((n - 50) * 2**40, "\n".join(lines[n::100])) for n in range(100)]
    settings = LineDedupSettings(float(threshold), counter_bits=14)
    check(deduplicate_lines(make_documents_df(spark, rows), settings), rows, threshold)
    assert len(candidates) > 1


def test_candidate_count_is_linear_for_many_similar_lines(spark, candidates):
    rng = random.Random(1)
    line = " ".join(f"w{n}" for n in range(30))
    rows = [(n, replace_random_words(rng, line, 1)) for n in range(6000)]
    result_df = deduplicate_lines(make_documents_df(spark, rows))
    assert (
        collect_sorted(result_df.filter("n_removed = 0").select("doc_id", "text"))
        == rows[:1]
    )
    assert sum(candidates) < 8 * len(rows)


def test_deduplicates_edge_case_and_long_texts(spark):
    long_text = random_text(random.Random(2), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d\n\nd c\tb a e\r\nA B C D\n",
        long_text,
        f"{long_text} more",
    ]
    rows = list(enumerate(texts))
    check(deduplicate_lines(make_documents_df(spark, rows)), rows)


def test_drop_duplicate_lines_preserves_columns_and_removes_emptied_documents(spark):
    unchanged_rows = [
        (1, "a b"),
        (1, "a b"),
        (3, None),
        (4, " "),
        (None, "a b"),
        (5, "same id\nother"),
    ]
    df = make_documents_df(
        spark, [*unchanged_rows, (2, "b a\n"), (5, "a b\nnew"), (5, "a b\nnew")]
    )
    expected_df = make_documents_df(spark, [*unchanged_rows, (5, "new"), (5, "new")])
    result_df = drop_duplicate_lines(df)
    assert result_df.columns == df.columns and collect_sorted(
        result_df
    ) == collect_sorted(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()


def get_candidate_pairs(
    lines: list[set], threshold: Fraction, rare_share: float = 0
) -> set[tuple]:
    """Return the (later, earlier) line index pairs that pass the candidate filters."""
    texts = [" ".join(f"w{word}" for word in line) for line in lines]
    ids = np.arange(len(lines))
    batch = pa.record_batch({"doc_id": ids, "text_hash": ids, "text": texts})
    sketch = TokenCountSketch(
        np.where(np.arange(1024) < rare_share * 1024, 2, 100).astype(np.uint8)
    )
    features = pa.concat_batches(
        list(line_sets.extract_line_features(sketch, threshold, [batch]))
    )
    postings = line_sets.build_postings(features, sketch, 1e9, probing=False)
    pairs = line_sets.find_candidates(postings, None, threshold, len(postings))
    return set(zip(pairs["doc_id"].to_pylist(), pairs["earlier_id"].to_pylist()))


def test_unrelated_lines_of_common_words_produce_few_candidates():
    rng = random.Random(3)
    lines = [set(rng.sample(range(100_000), 400)) for _ in range(1000)]
    assert len(get_candidate_pairs(lines, Fraction("0.8"))) < 2 * len(lines)


@pytest.mark.parametrize("threshold", ["1", "0.8", "0.55", "0.2"])
@pytest.mark.parametrize("rare_share", [0, 0.1, 1])
def test_signature_filter_has_no_false_negatives(threshold, rare_share):
    rng, ratio, lines = random.Random(4), Fraction(threshold), []
    for size in [*range(1, 70), *range(1, 20), 130, 1500]:
        words = rng.sample(range(3 * size), size)
        min_overlap = -(-size * ratio.numerator // ratio.denominator)
        lines += [
            set(words),
            set(words[:min_overlap]),
            set(words[-min_overlap:]),
            {*words[1:], -1},
        ]
    rng.shuffle(lines)
    similar_pairs = {
        (later, earlier)
        for later, line in enumerate(lines)
        for earlier, other in enumerate(lines[:later])
        if len(line & other) * ratio.denominator >= len(line | other) * ratio.numerator
    }
    assert similar_pairs and similar_pairs <= get_candidate_pairs(
        lines, ratio, rare_share
    )

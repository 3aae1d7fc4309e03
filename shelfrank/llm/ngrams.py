"""Sparse TF-IDF vectors of hashed character n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import run_length_encode
from shelfrank.llm.text import MEGABYTE, ROW_BITS, split_batches_by_bytes

FEATURE_BITS = 32 - ROW_BITS
NUM_FEATURES = 1 << FEATURE_BITS
SLICE_BYTES = MEGABYTE // 4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def count_ngrams(texts: pa.Array, max_n: int) -> SparseRows:
    """Count the n-grams of up to ``max_n`` characters in one slice of texts.

    Letters are lowercased and all other characters are treated as whitespace. Whitespace-only
    n-grams are skipped, so a text has no entries if and only if it contains no letters.
    """
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padding = " " * (max_n - 1)
    padded = [padding + text.decode(errors="replace").lower() for text in raw_texts]
    code_points = np.frombuffer(("".join(padded) + padding).encode("utf-32-le"), "<u4")
    letters = code_points * np.strings.isalpha(code_points.view("<U1"))
    row_prefixes = np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS
    rows = np.repeat(row_prefixes, [len(text) for text in padded])
    hashes = np.ones(len(rows), np.uint32)
    has_letter = np.zeros(len(rows), bool)
    keys = []
    for shift in range(max_n):
        next_letters = letters[shift : shift + len(rows)]
        hashes = ((hashes ^ hashes >> 15) + next_letters) * np.uint32(0x9E3779B1)
        has_letter |= next_letters > 0
        keys.append((rows | hashes >> ROW_BITS)[has_letter])
    keys, counts = run_length_encode(np.sort(np.concatenate(keys)))
    keys = keys.astype(np.int64)
    return SparseRows(keys >> FEATURE_BITS, keys & NUM_FEATURES - 1, counts)


def tf_idf(texts: pa.Array, max_n: int, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors using sublinear term frequency."""
    rows, features, counts = count_ngrams(texts, max_n)
    values = (1 + np.log(counts)) * idf[features]
    return SparseRows(
        rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows]
    )


def compute_idf(documents: DataFrame, max_n: int) -> np.ndarray:
    """Return the smoothed inverse document frequency of each feature over the ``text`` column."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the document count.
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            np.add.at(counts, count_ngrams(batch["text"], max_n).features, 1)
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)

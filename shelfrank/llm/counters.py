"""Approximate token counts over a DataFrame, using a fixed number of hash buckets."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PAGE_SIZE = 1 << 12
# Counts are quantized to one byte on a log scale with this many levels per doubling.
_LEVELS_PER_DOUBLING = 6


@dataclass(frozen=True)
class TokenCountSketch:
    """Sketch that gives an upper bound on the frequency of each unsigned token hash."""

    levels: np.ndarray

    def level(self, hashes: np.ndarray) -> np.ndarray:
        """Return each token's log-quantized bucket count: 0 if absent, 1 if seen once."""
        return self.levels.take(
            (hashes & np.uint64(len(self.levels) - 1)).view(np.int64)
        )

    def at_most(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each token's count."""
        return _levels_to_counts(self.level(hashes))

    def total(self) -> float:
        """Return an upper bound on the total token count."""
        return float(
            np.bincount(self.levels, minlength=256) @ _levels_to_counts(np.arange(256))
        )


def _levels_to_counts(levels: np.ndarray) -> np.ndarray:
    return np.append(0, np.exp2(np.arange(255) / _LEVELS_PER_DOUBLING))[levels]


def count_tokens(
    df: DataFrame,
    hash_tokens: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    bits: int,
) -> TokenCountSketch:
    """Count the hashes that ``hash_tokens`` yields for ``df`` in a ``2 ** bits``-byte sketch."""
    num_pages = max(1, (1 << bits) // _PAGE_SIZE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_pages, _PAGE_SIZE), np.uint32)
        for hashes in hash_tokens(batches):
            buckets = (hashes & np.uint64(counts.size - 1)).view(np.int64)
            np.add.at(counts.ravel(), buckets, np.uint32(1))
        nonzero = np.flatnonzero(counts != 0)
        offsets = np.searchsorted(
            nonzero, _PAGE_SIZE * np.arange(num_pages + 1)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "page": np.arange(num_pages),
                "cells": pa.ListArray.from_arrays(
                    offsets, (nonzero % _PAGE_SIZE).astype(np.int16)
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, counts.flat[nonzero].astype(np.float32)
                ),
            }
        ).filter(np.diff(offsets) > 0)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_PAGE_SIZE))
        for batch in batches:
            for page, buckets, counts in zip(*batch.columns):
                totals[page.as_py()][
                    buckets.values.to_numpy()
                ] += counts.values.to_numpy()
        for page, total in totals.items():
            levels = (
                np.ceil(_LEVELS_PER_DOUBLING * np.log2(np.maximum(total, 1))) + 1
            ) * (total > 0)
            yield pa.record_batch(
                {"page": [page], "levels": [levels.astype(np.uint8).tobytes()]}
            )

    partial_df = df.mapInArrow(
        count_partition, "page bigint, cells array<smallint>, counts array<float>"
    )
    merged_df = partial_df.repartition("page").mapInArrow(
        merge_counts, "page bigint, levels binary"
    )
    levels = np.zeros((num_pages, _PAGE_SIZE), np.uint8)
    for page, page_bytes in merged_df.collect():
        levels[page] = np.frombuffer(page_bytes, np.uint8)
    return TokenCountSketch(levels.ravel())

"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

The packing plan is computed only from the histogram of piece lengths (Krell et al., 2021), so its
cost depends on the capacity rather than the corpus size. Each piece is then assigned a slot based
on its rank among pieces of the same length.
"""

import bisect
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from shelfrank.functions.arrays import positions_within_groups
from shelfrank.llm.tables import (
    select_texts_with_ids,
    rank_within_key,
    text_session_config,
)
from shelfrank.llm.text import (
    MEGABYTE,
    split_batches_by_bytes,
    to_binary_array,
    encode_by_word,
    remembering,
)
from shelfrank.llm.token_ids import WordEncoder
from shelfrank.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class SlotAllocation(NamedTuple):
    """Slots for ``per_sequence`` equal-length pieces in each sequence of a contiguous range."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int = 0
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and split into pieces of at most ``capacity``.

    When a document is split, its first piece holds the remainder and the others are full. Each
    output row has ``doc_id``, the index ``piece``, the token offset ``start`` within the document,
    ``length``, and the token ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_path``
    points to a ``tokenizers`` JSON file whose tokens must not cross word boundaries.

    A null or empty text produces one piece containing ``eos_token_id``. Duplicate rows produce
    duplicate pieces. Rows with a null id and all other columns are dropped.
    """
    encoder = WordEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_encoder = remembering(encoder)
        for batch in split_batches_by_bytes(batches, 2 * MEGABYTE):
            encoded = encode_by_word(batch["text"], cached_encoder)
            pa.default_memory_pool().release_unused()
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.flatten().to_numpy(), offsets[1:], eos_token_id
            ).astype("<u4")
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = positions_within_groups(piece_counts)
            end = token_counts[rows] - (piece_counts[rows] - 1 - piece_idx) * capacity
            start = np.maximum(end - capacity, 0)
            serialized_ids = to_binary_array(
                token_ids, 4 * np.append(0, np.cumsum(end - start))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": serialized_ids.cast(pa.binary()),
                }
            )

    return select_texts_with_ids(documents).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same allocations so far are filled together as one run. Each length adds at
    most three runs, and filling a run at least halves its free space, so the plan has at most about
    ``3 * capacity * log2(capacity)`` entries.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}.")
    plan, num_sequences = [], 0
    runs: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            best_fit_idx = bisect.bisect_left(runs, (length,))
            if best_fit_idx == len(runs):
                num_needed = -(-(count - num_placed) // (capacity // length))
                runs.append((capacity, num_sequences, num_needed))
                num_sequences += num_needed
            free_space, first_sequence, num_available = runs.pop(best_fit_idx)
            per_sequence = min(free_space // length, count - num_placed)
            num_used = min(num_available, (count - num_placed) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    num_placed,
                    first_sequence,
                    num_used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_placed += num_used * per_sequence
            bisect.insort(
                runs, (free_space - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_available:
                bisect.insort(
                    runs,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Only ``doc_id``, ``piece`` and ``length`` are read. Other columns are passed through, but any
    existing ``sequence_id`` or ``offset`` is overwritten. Ids and offsets start at 0 with no gaps.
    Pieces of equal length are assigned slots in a deterministic pseudo-random order, and duplicate
    rows each get their own slot. Empty input returns an empty DataFrame.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keys = ["doc_id", "piece", "length"]
    row_id = monotonically_increasing_id().alias("row")
    with text_session_config(pieces.sparkSession):
        indexed_pieces = materialize(
            pieces.select(*keys, row_id, struct("*").alias("all"))
        )
    histogram = dict(
        indexed_pieces.groupBy("length").count().limit(capacity + 1).collect()
    )
    plan_schema = pa.schema([(name, pa.int64()) for name in SlotAllocation._fields])
    plan_rows = [allocation._asdict() for allocation in plan_slots(histogram, capacity)]
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, plan_schema)
    )

    max_group_size = max(histogram.values(), default=0)
    ranked = rank_within_key(
        indexed_pieces.select(*keys, "row"), "length", keys[:2], "row", max_group_size
    )
    assignments = (
        ranked.join(broadcast(plan), "length")
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter("nth >= 0 AND nth < sequences * per_sequence")
        .selectExpr(
            "row",
            "first_sequence + nth DIV per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )
    return indexed_pieces.join(assignments.hint("shuffle_hash"), "row").select(
        "all.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into ``ids`` and list their ``doc_ids`` and ``offsets``."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )

"""Per-partition stages of an ALS half-step, orchestrated by ``least_squares``.

Each block solves the factors for a subset of one side's ids. It receives their pairs and one copy
of each fixed-side vector that those pairs reference.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    slice_by_size,
    from_matrix,
    encode_pairs,
    run_length_encode,
    find_run_starts,
    to_list_array,
    to_matrix,
)
from shelfrank.functions.parcels import unpack_records, pack_records

# Schema for one side's factor vectors, each with the other side's blocks that need it.
VECTORS = "id bigint, factors array<double>, blocks array<int>"

# ``onward`` is the block that solves the ``other`` id, or -1 if that id is a hot key.
_PAIR_DTYPE = np.dtype(
    [("id", "i8"), ("other", "i8"), ("score", "f8"), ("onward", "i4")]
)
_PAIRS_AT_ONCE = 1 << 14

Batches = Iterator[pa.RecordBatch]


def _factor_copy_dtype(num_factors: int) -> np.dtype:
    return np.dtype([("id", "i8"), ("factors", "f8", (num_factors,))])


def pack_pairs(batches: Batches) -> Batches:
    """Serialise pairs into packed records, grouped by destination ``block``."""
    for batch in batches:
        pairs = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _PAIR_DTYPE.names], _PAIR_DTYPE
        )
        yield pack_records(pairs, batch["block"].to_numpy(), "pairs")


def deal_copies(batches: Batches) -> Batches:
    """Replicate each ``VECTORS`` row to its destination blocks as packed records."""
    for batch in filter(len, batches):
        factors = to_matrix(batch["factors"])
        vectors = np.empty(len(batch), _factor_copy_dtype(factors.shape[1]))
        vectors["id"], vectors["factors"] = batch["id"].to_numpy(), factors
        copies = np.repeat(vectors, pc.list_value_length(batch["blocks"]).to_numpy())
        yield pack_records(copies, batch["blocks"].flatten().to_numpy(), "copies")


def solve_block(
    batches: Batches, shared: np.ndarray, confidence: float, ridge: float
) -> Batches:
    """Solve a block's normal equations, given the Gram matrix ``shared`` by all ids.

    ``ridge`` is scaled by each id's pair count. Ids with the same count are solved in batches.
    """
    if not (batches := list(batches)):
        return
    pairs = unpack_records(batches, "pairs", _PAIR_DTYPE)
    copies = unpack_records(batches, "copies", _factor_copy_dtype(len(shared)))
    batches.clear()
    pairs = pairs.take(np.lexsort((pairs["other"], pairs["id"])))
    copy_idx = pc.index_in(
        pairs["other"].copy(), pa.array(copies["id"].copy())
    ).to_numpy()
    ids, counts = run_length_encode(pairs["id"])
    starts = np.cumsum(counts) - counts
    count_order = np.argsort(counts, kind="stable")

    factors = np.empty((len(ids), len(shared)))
    for group in np.split(count_order, find_run_starts(counts[count_order])[1:]):
        count = counts[group[0]]
        for part in slice_by_size(counts[group], _PAIRS_AT_ONCE):
            idx = starts[group[part], None] + np.arange(count)
            fixed = copies["factors"][copy_idx[idx]]
            weights = confidence * pairs["score"][idx, None]
            matrices = fixed.mT @ (weights * fixed) + (
                shared + ridge * count * np.eye(len(shared))
            )
            factors[group[part]] = np.linalg.solve(matrices, fixed.mT @ (1 + weights))[
                :, :, 0
            ]

    id_idx = np.repeat(np.arange(len(ids)), counts)
    has_block = pairs["onward"] >= 0
    routes, _ = run_length_encode(
        np.sort(encode_pairs(id_idx[has_block], pairs["onward"][has_block]))
    )
    blocks = to_list_array(
        routes.astype(np.int32), np.bincount(routes >> 32, minlength=len(ids))
    )
    yield pa.record_batch(
        {"id": ids, "factors": from_matrix(factors), "blocks": blocks}
    )

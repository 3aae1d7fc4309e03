"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    if len(column) == 0:
        return np.empty((0, 0))
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its group: lengths 2, 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and the length of each run of equal values."""
    starts = find_run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into indices: starts 7, 2 with lengths 2, 3 give 7, 8, 2, 3, 4."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is < ``limit``."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def encode_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two 32-bit indices into one 64-bit key for sorting and searching pairs."""
    return high.astype(np.int64) << 32 | low


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rechunk batches sorted by ``key_col`` so that no group crosses a batch boundary.

    Yields each batch with the start indices of its groups.
    """
    pending_group = None
    for batch in batches:
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        starts = find_run_starts(combined[key_col].to_numpy())
        if len(starts) > 1:
            yield combined.slice(0, starts[-1]), starts[:-1]
        pending_group = combined.slice(starts[-1]) if len(starts) else None
    if pending_group is not None:
        yield pending_group, np.zeros(1, np.int64)

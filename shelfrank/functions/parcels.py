"""Pack many small fixed-width records into a few binary rows to reduce shuffle overhead.

An iterative job that shuffles one row per vector spends most of its time on per-row overhead.
Instead, records bound for the same partition are serialized into binary blocks, one per row, much
as MLlib's ALS shuffles its factors in blocks. Each block is byte-transposed (the first byte of
every record, then the second, and so on), so ids and small counts compress very well.
"""

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import find_run_starts

PACKED_RECORDS_SCHEMA = "destination int, content string, records binary"

_MAX_RECORDS = 4096
_COUNT_BYTES = 4
# Below this many records, zstd frame headers cost more than per-plane compression saves.
_MIN_FRAME_RECORDS = 512


def _compress(records: np.ndarray, per_byte_plane: bool) -> bytes:
    planes = np.asarray(records).view(np.uint8).reshape(len(records), -1).T.copy()
    chunks = (
        planes
        if per_byte_plane and len(records) >= _MIN_FRAME_RECORDS
        else [planes.ravel()]
    )
    frames = (pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks)
    return b"".join([len(records).to_bytes(_COUNT_BYTES), *frames])


def pack_records(
    records: np.ndarray,
    partition_ids: np.ndarray,
    record_type: str,
    per_byte_plane: bool = False,
) -> pa.RecordBatch:
    """Pack a structured array into ``PACKED_RECORDS_SCHEMA`` rows, grouped by target partition.

    ``per_byte_plane`` compresses each byte position as a separate frame. This suits floating-point
    data, whose few distinct exponents would otherwise share an entropy code with the random
    mantissa bytes.
    """
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    starts = np.union1d(
        find_run_starts(partition_ids), np.arange(0, len(records), _MAX_RECORDS)
    )
    blocks = [
        _compress(records.take(idx), per_byte_plane)
        for idx in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {
            "destination": partition_ids[starts].astype(np.int32),
            "content": pa.repeat(record_type, len(starts)),
            "records": pa.array(blocks, pa.binary()),
        }
    )


def unpack_records(
    batches: list[pa.RecordBatch], record_type: str, dtype: np.dtype
) -> np.ndarray:
    """Unpack all blocks whose ``content`` equals ``record_type`` into one structured array."""
    blocks = [
        block.as_buffer()
        for batch in batches
        for block_type, block in zip(batch["content"].to_pylist(), batch["records"])
        if block_type == record_type
    ]
    counts = [int.from_bytes(block[:_COUNT_BYTES].to_pybytes()) for block in blocks]
    records = np.empty((sum(counts), dtype.itemsize), np.uint8)
    for block, chunk in zip(
        blocks, np.split(records, np.cumsum(counts, dtype=np.int64))
    ):
        planes = pa.decompress(block[_COUNT_BYTES:], chunk.size, "zstd")
        chunk[:] = np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T
    return records.ravel().view(dtype)

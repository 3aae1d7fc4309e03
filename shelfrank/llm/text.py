"""Texts as arrays of bytes and words, for code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    slice_by_size,
    positions_within_groups,
    splitmix64,
    to_list_array,
)

# No slice has more than 2 ** ROW_BITS rows, so a row's number fits beside a hash in one integer.
ROW_BITS = 14
MEGABYTE = 1 << 20
_WORD_CACHE_BYTES = 16 * MEGABYTE


def slice_by_text_bytes(limit: int, *columns: pa.Array) -> Iterator[slice]:
    """Cut rows into slices with about ``limit`` bytes of text. No text is ever cut."""
    sizes = sum(
        pc.binary_length(c).fill_null(0).to_numpy().astype(np.int64) for c in columns
    )
    return slice_by_size(sizes + (limit >> ROW_BITS) + 1, limit)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about ``limit`` bytes of ``column``, which bounds working memory."""
    yield from (
        batch[part]
        for batch in batches
        for part in slice_by_text_bytes(limit, batch[column])
    )
    # A worker outlives its task, and would otherwise keep the most that any task ever needed.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_utf8_buffer(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts end to end, and their offsets. A null text is empty."""
    before, after, nothing = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    filled = texts.cast(pa.large_binary()).fill_null(nothing)
    _, offsets, data = pc.binary_join_element_wise(
        before, filled, after, nothing
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """View the stretches of ``data`` between consecutive byte offsets as a binary column."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of bytes other than ASCII white space."""
    inside = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    changes = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return changes[::2], changes[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty spans of bytes to 64 bits, taking eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts

    def block(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return windows[at] << np.maximum(64 - 8 * left, 0).view(np.uint64)

    hashes = block(starts, lengths) + lengths.view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    long = np.flatnonzero(lengths > 8)
    blocks = (lengths[long] - 1) >> 3
    spans = np.repeat(long, blocks)
    before = 8 * positions_within_groups(blocks) + 8
    later = splitmix64(block(starts[spans] + before, lengths[spans] - before))
    placed = splitmix64(later + before.view(np.uint64))
    hashes[long] += np.add.reduceat(placed, np.cumsum(blocks) - blocks)
    return splitmix64(hashes)


def compute_fingerprints(hashes: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Digest each run of hashes to 16 bytes that do not depend on the order within the run."""
    once = splitmix64(hashes)
    sums = np.stack(
        [np.add.reduceat(part, starts) for part in (once, splitmix64(once))], axis=1
    )
    return to_binary_array(sums.ravel(), 16 * np.arange(len(starts) + 1)).cast(
        pa.binary()
    )


def remembering(
    encode: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Spare ``encode`` the words of its first calls, among which all frequent words are."""
    memo = None

    def recall(words: pa.Array) -> pa.Array:
        nonlocal memo
        if memo is None:
            memo = pa.record_batch({"word": words, "ids": encode(words)})
            return memo["ids"]
        places = pc.index_in(words, memo["word"]).fill_null(-1).to_numpy().copy()
        new = words.filter(places < 0)
        places[places < 0] = len(memo) + np.arange(len(new))
        known = pa.concat_batches(
            [memo, pa.record_batch({"word": new, "ids": encode(new)})]
        )
        memo = known if known.nbytes <= _WORD_CACHE_BYTES else memo
        return known["ids"].take(places)

    return recall


def encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray], prefix: bytes = b""
) -> pa.ListArray:
    """Turn texts into lists of token ids, calling ``encode`` once per distinct word.

    A word here runs from one space up to the next. That gives the ids of the whole text for any
    vocabulary in which no token has a space after something other than white space.
    """
    data, offsets = to_utf8_buffer(texts, prefix)
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    # White space beyond ASCII has two bytes that begin with C2, or three that begin with E1 to E3.
    after_ink = (data[spaces - 1] > ord(" ")) & (data[spaces - 2] != 0xC2)
    after_ink &= (data[spaces - 3] < 0xE1) | (data[spaces - 3] > 0xE3)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces[after_ink]] = is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    words = to_binary_array(data, cuts).dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return to_list_array(
        ids.flatten(), np.diff(ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)])
    )

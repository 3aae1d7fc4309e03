"""Word-set features and candidate filters for an exact similarity join between lines.

Words are sorted by ascending frequency. Two similar sets must then share a word in their prefixes
(prefix filter), have similar sizes (length filter), and have enough words left after their first
shared word (positional filter; Xiao et al., 2008). A 128-bit parity bitmap of each set also gives
a lower bound on their symmetric difference. None of these filters produces false negatives.

The number of lines sharing a word grows linearly with the corpus, and the number of pairs
quadratically, so only rare words are used as single-word signatures. The others are hashed into
groups, and two words from the same group form a pair signature (Wang et al., 2016).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import (
    expand_ranges,
    encode_pairs,
    positions_within_groups,
    run_length_encode,
    splitmix64,
)
from shelfrank.llm.counters import TokenCountSketch
from shelfrank.llm.text import (
    MEGABYTE,
    split_batches_by_bytes,
    to_binary_array,
    hash_spans,
    to_utf8_buffer,
    find_word_spans,
)

# A known duplicate of an earlier line's word set has ``earlier_id`` set and a null ``prefix``.
# ``prefix`` stores four bytes per signature, and ``skipped`` stores one.
LINES_SCHEMA = (
    "doc_id bigint, text_hash int, line int, set_hash bigint, size int, "
    "low_bits bigint, high_bits bigint, prefix binary, skipped binary, earlier_id bigint"
)
CANDIDATES_SCHEMA = (
    "doc_id bigint, line int, earlier_id bigint, earlier_line int, unfinished boolean"
)

# A posting for one signature of one line. ``rest`` is an upper bound on the overlap with any line
# that shares no earlier signature. ``split`` marks a posting list with chunks besides ``chunk``.
POSTING_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("low_bits", "i8"),
        ("high_bits", "i8"),
        ("line", "i4"),
        ("size", "i4"),
        ("rest", "i4"),
        ("chunk", "u4"),
        ("split", "?"),
    ]
)

# Words with at most this many occurrences are single-word signatures. Affects performance only.
RARE_WORD_THRESHOLD = 256

_COLLAPSE_BATCH_SIZE = 500_000


def word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the hashes of all words in ``text``."""
    for batch in split_batches_by_bytes(batches, MEGABYTE // 2):
        data, _ = to_utf8_buffer(batch["text"], suffix=b"\n")
        yield hash_spans(data, *find_word_spans(data))


def prefix_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the 32-bit hashes of all signatures in ``prefix``."""
    return (to_utf8_buffer(batch["prefix"])[0].view(np.uint32) for batch in batches)


def _compute_group_counts(scales: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the number of word groups for pairs whose shorter line has >= ``2 ** scale`` words.

    Similar lines share more words than there are groups, so two shared words fall in the same
    group. A count of 0 means one shared word may be enough, so pair signatures cannot be used.
    """
    num, den = threshold.as_integer_ratio()
    sizes = 1 << scales.astype(np.int64)
    return np.minimum(
        -(-sizes * num // den) - 1, 3 * sizes * (den - num) // (2 * den) + 1
    )


def _compute_signatures(
    words: np.ndarray, is_rare: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return signatures, ``skipped`` counts and per-set offsets for concatenated sorted word sets.

    A word completes a signature if it is rare or follows another word of its group. At the first
    signature two sets share, each earlier such word implies one word missing from the other set.
    ``skipped`` counts these words; a set emits no more signatures once the threshold is unreachable.
    """
    line_indices = np.arange(len(sizes))
    set_starts = np.cumsum(sizes) - sizes
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = sizes - min_overlap + 1
    num_rare = np.minimum(
        np.add.reduceat(is_rare, set_starts, dtype=np.int64), prefix_lengths
    )
    min_scale = np.frexp(min_overlap)[1] - 1
    max_scale = np.frexp(sizes)[1] - 1
    num_singles = np.where(
        _compute_group_counts(min_scale, threshold) > 0, num_rare, prefix_lengths
    )

    # Group each set once per possible scale of the shorter line in a similar pair.
    num_scales = np.where(num_rare < prefix_lengths, max_scale - min_scale + 1, 0)
    set_ids = np.repeat(line_indices, num_scales)
    num_groups = _compute_group_counts(expand_ranges(min_scale, num_scales), threshold)
    spans = (
        np.minimum(prefix_lengths[set_ids] + num_groups, sizes[set_ids])
        - num_rare[set_ids]
    ) * (num_groups > 0)
    frequent_words = words[expand_ranges((set_starts + num_rare)[set_ids], spans)]
    word_lines = np.repeat(set_ids, spans)
    group_ids = (frequent_words >> 32).view(np.int64) % np.repeat(num_groups, spans)
    group_ids += np.repeat(np.cumsum(num_groups) - num_groups, spans)
    order = np.sort(encode_pairs(group_ids, np.arange(len(group_ids)))) & 0xFFFFFFFF
    pair_counts = np.empty_like(order)
    pair_counts[order] = positions_within_groups(run_length_encode(group_ids[order])[1])
    num_completed = np.append(0, np.cumsum(pair_counts > 0))
    skipped = (
        num_completed[:-1]
        - np.repeat(num_completed[np.cumsum(spans) - spans], spans)
        + num_rare[word_lines]
    )
    pair_counts = (pair_counts * (skipped < prefix_lengths[word_lines]))[order]
    left_idx = order[expand_ranges(np.arange(len(order)) - pair_counts, pair_counts)]
    right_idx = np.repeat(order, pair_counts)

    pair_hashes = splitmix64(frequent_words[left_idx]) + frequent_words[right_idx]
    hashes = np.append(
        words[expand_ranges(set_starts, num_singles)], pair_hashes
    ).astype(np.uint32)
    skipped = (
        np.append(positions_within_groups(num_singles), skipped[right_idx])
        .clip(max=255)
        .astype(np.uint8)
    )
    signature_lines = np.append(
        np.repeat(line_indices, num_singles), word_lines[right_idx]
    )
    order = np.argsort(signature_lines, kind="stable")
    return (
        hashes[order],
        skipped[order],
        np.searchsorted(signature_lines[order], np.arange(len(sizes) + 1)),
    )


def extract_line_features(
    word_counts: TokenCountSketch,
    threshold: Fraction,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert documents to one ``LINES_SCHEMA`` row per line that contains a word."""
    for batch in split_batches_by_bytes(batches, MEGABYTE // 2):
        data, offsets = to_utf8_buffer(batch["text"], suffix=b"\n")
        starts, ends = find_word_spans(data)
        newlines = np.flatnonzero(data == ord("\n"))
        words, word_ids = np.unique(hash_spans(data, starts, ends), return_inverse=True)
        order = np.argsort(word_counts.level(words), kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        words_per_line = np.diff(np.searchsorted(starts, newlines), prepend=0)
        line_indices = np.repeat(np.arange(len(newlines)), words_per_line)
        line_word_keys, _ = run_length_encode(
            np.sort(encode_pairs(line_indices, ranks[word_ids]))
        )
        is_rare = (word_counts.at_most(words) <= RARE_WORD_THRESHOLD)[order][
            line_word_keys & 0xFFFFFFFF
        ]
        words = words[order][line_word_keys & 0xFFFFFFFF]

        line_indices, sizes = run_length_encode(line_word_keys >> 32)
        set_starts = np.cumsum(sizes) - sizes
        rows = np.searchsorted(offsets, newlines[line_indices], "right") - 1
        prefix, skipped, prefix_offsets = _compute_signatures(
            words, is_rare, sizes, threshold
        )
        is_high, bit = words >> 57 & 1, words >> 58
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "line": (
                    line_indices - np.searchsorted(newlines, offsets)[rows]
                ).astype(np.int32),
                "set_hash": np.add.reduceat(words, set_starts).view(np.int64),
                "size": sizes.astype(np.int32),
                "low_bits": np.bitwise_xor.reduceat(
                    (1 - is_high) << bit, set_starts
                ).view(np.int64),
                "high_bits": np.bitwise_xor.reduceat(is_high << bit, set_starts).view(
                    np.int64
                ),
                "prefix": to_binary_array(prefix, 4 * prefix_offsets).cast(pa.binary()),
                "skipped": to_binary_array(skipped, prefix_offsets).cast(pa.binary()),
                "earlier_id": pa.nulls(len(line_indices), pa.int64()),
            }
        )


def _collapse_duplicate_lines(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sort_keys = ["set_hash", "low_bits", "high_bits", "doc_id", "line", "text_hash"]
    lines = lines.sort_by([(key, "ascending") for key in sort_keys])
    key_changed = np.ones((len(sort_keys), len(lines)), bool)
    key_changed[:, 1:] = [np.diff(lines[key].to_numpy()) != 0 for key in sort_keys]
    *_, is_new_set, _, is_new_location, is_new_row = np.logical_or.accumulate(
        key_changed
    )
    first_rows = np.flatnonzero(is_new_set)[np.cumsum(is_new_set) - 1]
    location_ids = np.cumsum(is_new_location)
    yield lines.filter(is_new_row & (location_ids == location_ids[first_rows]))
    duplicate_rows = np.flatnonzero(
        is_new_row & (location_ids > location_ids[first_rows])
    )
    columns = dict(zip(lines.schema.names, lines.take(duplicate_rows).columns))
    # Marked duplicates no longer need to be co-located, so rehash by (doc_id, line) to avoid skew.
    location_hashes = (
        splitmix64(columns["doc_id"].to_numpy()).view(np.int64)
        + columns["line"].to_numpy()
    )
    columns |= {
        "set_hash": location_hashes,
        "earlier_id": lines["doc_id"].take(first_rows[duplicate_rows]),
    }
    nulls = pa.nulls(len(duplicate_rows), pa.binary())
    yield pa.record_batch(columns | {"prefix": nulls, "skipped": nulls})


def collapse_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark ``LINES_SCHEMA`` rows whose word set duplicates an earlier line in the same buffer."""
    buffer, row_count = [], 0
    for batch in batches:
        is_unmatched = batch["earlier_id"].is_null()
        yield batch.filter(pc.invert(is_unmatched))
        buffer.append(batch.filter(is_unmatched))
        if (row_count := row_count + len(buffer[-1])) >= _COLLAPSE_BATCH_SIZE:
            yield from _collapse_duplicate_lines(pa.concat_batches(buffer))
            buffer, row_count = [], 0
    if row_count:
        yield from _collapse_duplicate_lines(pa.concat_batches(buffer))


def meets_jaccard_threshold(
    threshold: Fraction, left_lines: pa.Array, right_lines: pa.Array
) -> pa.Array:
    """Return whether the word-set Jaccard similarity of each pair of lines meets the threshold."""

    def to_word_sets(column: pa.Array) -> Iterator[set]:
        return (
            set(line.split()) for line in column.cast(pa.large_binary()).to_pylist()
        )

    num, den = threshold.as_integer_ratio()
    pairs = zip(to_word_sets(left_lines), to_word_sets(right_lines))
    return pa.array(
        [len(a & b) * den >= len(a | b) * num for a, b in pairs], pa.bool_()
    )


def build_postings(
    lines: pa.RecordBatch,
    signature_counts: TokenCountSketch,
    lines_per_chunk: float,
    probing: bool,
) -> np.ndarray:
    """Build inverted-index postings for the signatures of each line.

    ``signature_counts`` gives an upper bound on the length of each posting list. Lists are split
    into chunks of about ``lines_per_chunk``. A line is assigned to one chunk of a list, or
    replicated to all of them if ``probing`` is true. Lists with fewer than two lines are dropped.
    """
    data, offsets = to_utf8_buffer(lines["prefix"])
    signatures = data.view(np.uint32).astype(np.uint64)
    shared_idx = np.flatnonzero(signature_counts.level(signatures) > 1)
    num_chunks = np.ceil(
        signature_counts.at_most(signatures[shared_idx]) / lines_per_chunk
    ).astype(np.int64)
    if probing:
        shared_idx = np.repeat(shared_idx, num_chunks)
    rows = np.repeat(np.arange(len(lines)), np.diff(offsets) // 4)[shared_idx]
    postings = np.zeros(len(rows), POSTING_DTYPE)
    for name in ("doc_id", "line", "size", "low_bits", "high_bits"):
        postings[name] = lines[name].to_numpy()[rows]
    postings["rest"] = (
        postings["size"] - to_utf8_buffer(lines["skipped"])[0][shared_idx]
    )
    postings["chunk"] = signatures[shared_idx]
    if probing:
        postings["chunk"] += positions_within_groups(num_chunks).astype(np.uint32)
    else:
        split_idx = np.flatnonzero(num_chunks > 1)
        location_hashes = splitmix64(postings["doc_id"][split_idx]) + postings["line"][
            split_idx
        ].astype(np.uint64)
        salt = splitmix64(
            location_hashes + signatures[shared_idx[split_idx]]
        ) % num_chunks[split_idx].view(np.uint64)
        postings["chunk"][split_idx] += salt.astype(np.uint32)
        postings["split"][split_idx] = True
    return postings


def find_candidates(
    postings: np.ndarray,
    probes: np.ndarray | None,
    threshold: Fraction,
    max_candidates: int,
) -> pa.RecordBatch:
    """Pair each probe with up to ``max_candidates`` earlier lines in its chunk that pass all filters.

    If ``probes`` is None, the postings are self-joined within each chunk. A probe that may have
    more candidates also gets a row with ``unfinished`` set and a null earlier line.
    """
    num = threshold.numerator
    den = threshold.denominator
    keys = encode_pairs(postings["chunk"], postings["size"])
    order = np.argsort(keys)
    keys = keys[order]
    is_same_key = keys[1:] == keys[:-1]
    tie_idx = np.flatnonzero(
        np.append(is_same_key, False) | np.append(False, is_same_key)
    )
    ties = postings.take(order[tie_idx])
    order[tie_idx] = order[tie_idx][
        np.lexsort((ties["line"], ties["doc_id"], keys[tie_idx]))
    ]
    postings = postings.take(order)
    postings = {name: postings[name].copy() for name in POSTING_DTYPE.names}
    probes = postings if probes is None else probes
    probe_sizes = probes["size"].astype(np.int64)
    max_overlap = probes["rest"].astype(np.int64)
    min_size = -(-probe_sizes * num // den)
    max_size = np.minimum(
        max_overlap * (num + den) // num - probe_sizes, np.iinfo(np.int32).max
    )
    cursor = np.searchsorted(keys, encode_pairs(probes["chunk"], min_size))
    end = np.searchsorted(keys, encode_pairs(probes["chunk"], max_size), "right")

    active, num_candidates = np.flatnonzero(cursor < end), np.zeros(
        len(probe_sizes), np.int64
    )
    probe_rows = [active[:0]]
    match_rows = [active[:0]]
    while len(active):
        posting_idx = cursor[active]
        total_size = probe_sizes[active] + postings["size"][posting_idx]
        hamming_distance = sum(
            np.bitwise_count(
                (probes[field][active] ^ postings[field][posting_idx]).view(np.uint64)
            )
            for field in ("low_bits", "high_bits")
        ).astype(np.int64)
        bitmap_hits = np.flatnonzero(
            hamming_distance * (num + den) <= total_size * (den - num)
        )
        probe_idx, posting_idx, total_size = (
            active[bitmap_hits],
            posting_idx[bitmap_hits],
            total_size[bitmap_hits],
        )
        doc_id = probes["doc_id"][probe_idx]
        other_id = postings["doc_id"][posting_idx]
        is_candidate = np.where(
            doc_id == other_id,
            postings["line"][posting_idx] < probes["line"][probe_idx],
            other_id < doc_id,
        )
        is_candidate &= (
            postings["rest"][posting_idx].astype(np.int64) * (num + den)
            >= total_size * num
        )
        probe_rows.append(probe_idx[is_candidate])
        match_rows.append(posting_idx[is_candidate])
        num_candidates[probe_rows[-1]] += 1
        cursor[active] += 1
        active = active[
            (cursor[active] < end[active]) & (num_candidates[active] < max_candidates)
        ]

    unfinished = np.flatnonzero((cursor < end) | probes["split"])
    probe_rows = np.concatenate([*probe_rows, unfinished])
    match_rows = np.concatenate(match_rows)
    match_rows = pa.concat_arrays(
        [pa.array(match_rows), pa.nulls(len(unfinished), pa.int64())]
    )
    return pa.record_batch(
        {
            "doc_id": probes["doc_id"][probe_rows],
            "line": probes["line"][probe_rows],
            "earlier_id": pa.array(postings["doc_id"]).take(match_rows),
            "earlier_line": pa.array(postings["line"]).take(match_rows),
            "unfinished": match_rows.is_null(),
        }
    )

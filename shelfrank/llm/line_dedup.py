"""Corpus-wide removal of near-duplicate lines.

Lines are split on line feeds and ordered by document id, then by position. A line is a duplicate of
an earlier one if the Jaccard similarity of their word sets meets a threshold. Words are split on
ASCII whitespace and are case-sensitive.

Lines with identical word sets are deduplicated first. The rest are indexed in posting lists by
their rarest words or word pairs. Filters with no false negatives generate candidates, which are
verified against the actual words. One match is enough to remove a line, so the search runs in
rounds: a line first tries a single candidate from its own chunk of each posting list, and probes
all chunks for more only while it has no match and unchecked candidates remain. This keeps the cost
of a large cluster of similar lines linear in its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    regexp_count,
    sort_array,
    split,
    struct,
)

from shelfrank.functions.parcels import (
    PACKED_RECORDS_SCHEMA,
    unpack_records,
    pack_records,
)
from shelfrank.llm import line_sets
from shelfrank.llm.counters import TokenCountSketch, count_tokens
from shelfrank.llm.tables import (
    sparse_left_join,
    select_texts_with_ids,
    bloom_prefilter,
    text_session_config,
)
from shelfrank.operators.joins import join_dimension, get_parallelism
from shelfrank.sources.scratch import materialize, materialize_and_cleanup

CHUNK_LINES = 2048
POSTINGS_PER_PARTITION = 400_000
WORDS_PER_PARTITION = 5_000_000
QUOTA_GROWTH = 64

_LINE_KEY = ["doc_id", "line"]
_EARLIER_LINE_KEY = ["earlier_id", "earlier_line"]


@dataclass(frozen=True)
class LineDedupSettings:
    """Similarity threshold and word frequency sketch size for line deduplication."""

    threshold: float = 0.8
    # Words are hashed into 2 ** counter_bits one-byte counters, which are broadcast. More counters
    # keep posting lists short on a larger corpus; the setting does not affect the result.
    counter_bits: int = 22

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons with it are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _verify(candidates: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one earlier match for each line with a candidate that meets the Jaccard threshold."""
    pairs = candidates.filter("NOT unfinished").drop("unfinished")
    line_keys = pairs.select(_LINE_KEY).union(pairs.select(_EARLIER_LINE_KEY))
    lines = bloom_prefilter(texts, line_keys, "doc_id").selectExpr(
        "doc_id", "text_hash", r"posexplode(split(text, '\n')) AS (line, content)"
    )
    lines = materialize(bloom_prefilter(lines, line_keys, *_LINE_KEY))
    earlier_lines = lines.selectExpr(
        "doc_id AS earlier_id", "line AS earlier_line", "content AS other"
    )

    @arrow_udf("boolean")
    def is_similar(content: pa.Array, other: pa.Array) -> pa.Array:
        return line_sets.meets_jaccard_threshold(threshold, content, other)

    return (
        join_dimension(
            join_dimension(pairs, lines, _LINE_KEY), earlier_lines, _EARLIER_LINE_KEY
        )
        .filter(is_similar("content", "other"))
        .groupBy(*_LINE_KEY, "text_hash")
        .agg(F.min("earlier_id").alias("earlier_id"))
    )


def _find_similar_lines(
    distinct_lines: DataFrame, texts: DataFrame, settings: LineDedupSettings
) -> Iterator[DataFrame]:
    """Yield the ``distinct_lines`` that match an earlier line, one DataFrame per search round."""
    threshold = settings.ratio

    def count_prefixes(lines: DataFrame) -> TokenCountSketch:
        return count_tokens(
            lines.select("prefix"), line_sets.prefix_hashes, settings.counter_bits
        )

    prefix_counts = count_prefixes(distinct_lines)
    # Hash collisions inflate the counters, which must not make a short posting list look long.
    num_postings = prefix_counts.total()
    chunk_lines = max(CHUNK_LINES, 4 * num_postings / len(prefix_counts.levels))
    num_partitions = max(
        get_parallelism(distinct_lines.sparkSession),
        math.ceil(num_postings / POSTINGS_PER_PARTITION),
    )

    def pack_postings(
        lines: DataFrame, list_sizes: TokenCountSketch, role: str
    ) -> DataFrame:
        def flush(buffer: list[np.ndarray]) -> pa.RecordBatch:
            entries = np.concatenate(buffer)
            buffer.clear()
            return pack_records(entries, entries["chunk"] % num_partitions, role)

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Buffer across batches to avoid tiny packed payloads when there are many partitions.
            buffer = []
            for batch in batches:
                buffer.append(
                    line_sets.build_postings(
                        batch, list_sizes, chunk_lines, role == "probes"
                    )
                )
                if sum(map(len, buffer)) >= POSTINGS_PER_PARTITION:
                    yield flush(buffer)
            if buffer:
                yield flush(buffer)

        return lines.mapInArrow(emit_postings, PACKED_RECORDS_SCHEMA)

    def generate_candidates(postings: DataFrame, quota: int) -> DataFrame:
        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed = list(batches)
            indexed = unpack_records(packed, "listed", line_sets.POSTING_DTYPE)
            probes = (
                unpack_records(packed, "probes", line_sets.POSTING_DTYPE)
                if quota > 1
                else None
            )
            yield line_sets.find_candidates(indexed, probes, threshold, quota)

        shuffled = postings.repartitionById(num_partitions, "destination")
        return materialize(
            shuffled.mapInArrow(probe_partition, line_sets.CANDIDATES_SCHEMA).distinct()
        )

    postings, probe_lines, quota = (
        pack_postings(distinct_lines, prefix_counts, "listed"),
        distinct_lines,
        1,
    )
    while True:
        candidates = generate_candidates(postings, quota)
        matched = materialize(_verify(candidates, texts, threshold))
        yield matched
        pending = materialize(
            candidates.filter("unfinished").join(matched, _LINE_KEY, "left_anti")
        )
        if pending.isEmpty():
            return
        probe_lines = materialize(
            bloom_prefilter(probe_lines, pending, *_LINE_KEY).join(
                pending, _LINE_KEY, "left_semi"
            )
        )
        probe_counts = count_prefixes(probe_lines)
        probed_sizes = TokenCountSketch(
            prefix_counts.levels * (probe_counts.levels > 0)
        )
        postings = pack_postings(distinct_lines, probed_sizes, "listed").union(
            pack_postings(probe_lines, probed_sizes, "probes")
        )
        # With fewer lines remaining, each can check more candidates at the same total cost.
        quota = max(quota * QUOTA_GROWTH, int(num_postings / probe_counts.total()))


def _find_duplicate_lines(texts: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return the duplicate lines per document, each with the document id of an earlier match."""
    word_counts = count_tokens(
        texts.select("text"), line_sets.word_hashes, settings.counter_bits
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return line_sets.collapse_equal(
            line_sets.extract_line_features(word_counts, settings.ratio, batches)
        )

    num_partitions = max(
        get_parallelism(texts.sparkSession),
        math.ceil(word_counts.total() / WORDS_PER_PARTITION),
    )
    shuffled = texts.mapInArrow(extract_features, line_sets.LINES_SCHEMA).repartition(
        num_partitions, "set_hash"
    )
    lines = materialize(
        shuffled.mapInArrow(line_sets.collapse_equal, line_sets.LINES_SCHEMA)
    )
    distinct_lines = lines.filter("earlier_id IS NULL").drop(
        "text_hash", "set_hash", "earlier_id"
    )
    exact_matches = lines.filter("earlier_id IS NOT NULL").select(
        *_LINE_KEY, "text_hash", "earlier_id"
    )
    matches = reduce(
        DataFrame.unionByName,
        _find_similar_lines(distinct_lines, texts, settings),
        exact_matches,
    )
    duplicates = sort_array(collect_set(struct("line", "earlier_id"))).alias("repeats")
    return matches.groupBy("doc_id", "text_hash").agg(duplicates)


def _rewrite_texts(documents: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return each input row as ``original``, with its deduplicated text and removal details."""
    texts = select_texts_with_ids(documents).withColumn("text_hash", F.hash("text"))
    with text_session_config(documents.sparkSession):
        duplicates = materialize_and_cleanup(
            documents.sparkSession, lambda: _find_duplicate_lines(texts, settings)
        )
    rows = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS text_hash", "struct(*) AS original"
    )
    retained_indices = "array_except(sequence(0, size(lines) - 1), repeats.line)"
    deduplicated_text = (
        rf"array_join(transform({retained_indices}, line -> lines[line]), '\n')"
    )
    return (
        sparse_left_join(rows, duplicates, "doc_id", "text_hash")
        .withColumn("lines", split("original.text", "\n"))
        .selectExpr(
            "original",
            "doc_id",
            f"IF(repeats IS NULL, original.text, {deduplicated_text}) AS text",
            "coalesce(array_size(repeats), 0) AS n_removed",
            "coalesce(repeats.line, array()) AS removed_lines",
            "coalesce(repeats.earlier_id, array()) AS earlier_doc_ids",
        )
    )


def deduplicate_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return every row's ``doc_id`` and its ``text`` with duplicate lines removed.

    ``n_removed`` counts the removed lines, ``removed_lines`` holds their zero-based indices, and
    ``earlier_doc_ids`` holds the document id of an earlier match for each. A match counts even if
    it is itself removed. The result is exact unless 64-bit word hashes collide.

    Blank lines are preserved, as are null and empty texts. Rows with a null id are excluded from
    matching and returned unchanged. Rows that share an id tie in the ordering, so duplicate rows
    get the same result. Other columns are ignored, and empty input produces empty output.
    """
    return _rewrite_texts(documents.select("doc_id", "text"), settings).drop("original")


def drop_duplicate_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Deduplicate ``text`` as ``deduplicate_lines`` does, preserving all other columns.

    Documents that lose all their words to deduplication are dropped.
    """
    rows = _rewrite_texts(documents, settings)
    # Filtering on the deduplicated text would make Spark re-split the original for every line.
    num_non_blank_lines = regexp_count("original.text", lit(r"[^ \x09-\x0D][^\n]*"))
    rows = rows.filter(
        (col("n_removed") == 0) | (col("n_removed") < num_non_blank_lines)
    )
    updated_row = col("original").withField("text", col("text"))
    return rows.select(updated_row.alias("row")).select("row.*")

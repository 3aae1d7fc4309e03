"""Near-duplicate document clustering using LSH banding of DartMinHash signatures.

Two documents share an edge if the count-weighted Jaccard similarity of their word shingles meets a
threshold. A cluster (``class_id``) is a connected component of that graph. Signatures only generate
candidate pairs; every edge is verified on the full texts.

Documents with identical shingles are deduplicated first, and the rest are bucketed by band. The
first pass checks only each document's best candidates, which is enough to merge large groups of
near duplicates. The second pass considers all pairs in a bucket that are still in different
clusters, in tiles of bounded size. A text is shuffled once per tile that needs it, and tiles emit
only edges between clusters. Bucket sizes are not capped, and pairs within a cluster are never
verified.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    first,
    make_valid_utf8,
    struct,
)

from shelfrank.functions.arrays import (
    expand_ranges,
    encode_pairs,
    find_run_starts,
    splitmix64,
    to_list_array,
    align_batches_to_groups,
)
from shelfrank.llm.dart_minhash import (
    count_shingles,
    compute_signatures,
    compute_similarities,
)
from shelfrank.llm.tables import (
    sparse_left_join,
    select_texts_with_ids,
    bloom_prefilter,
    text_session_config,
)
from shelfrank.llm.text import (
    MEGABYTE,
    ROW_BITS,
    split_batches_by_bytes,
    to_binary_array,
    compute_fingerprints,
    to_utf8_buffer,
)
from shelfrank.operators.components import connected_components
from shelfrank.operators.joins import join_dimension, repartition_across_cluster
from shelfrank.sources.scratch import materialize, materialize_and_cleanup

CHUNK_DOCUMENTS = 256


@dataclass(frozen=True)
class NearDedupSettings:
    """MinHash LSH settings. The defaults miss about 1 in 7,000 pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    seed: int = 0

    @property
    def size(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_size

    @property
    def min_agreement(self) -> float:
        """Minimum matching hashes for a candidate pair: the mean at the threshold minus 4 sigma."""
        expected = self.size * self.threshold
        return expected - 4 * math.sqrt(expected * (1 - self.threshold))


def _compute_minhash_batches(
    settings: NearDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, 2 * MEGABYTE):
        shingles = count_shingles(batch["text"], settings.shingle_words)
        shingle_hashes = splitmix64(shingles.keys << ROW_BITS) + shingles.weights.view(
            np.uint64
        )
        signatures = compute_signatures(shingles, settings.size, settings.seed).ravel()
        signature_bytes = to_binary_array(
            signatures, 2 * settings.size * np.arange(len(batch) + 1)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": compute_fingerprints(
                    shingle_hashes, find_run_starts(shingles.owners)
                ),
                "signature": signature_bytes.cast(pa.binary()),
            }
        )


def _find_bucket_members(
    distinct_docs: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the documents in each non-singleton LSH ``bucket``, with its size as ``members``."""
    band_bytes = 2 * settings.band_size
    bucket_expr = (
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    )
    bucket_array_expr = (
        f"transform(sequence(0, {settings.bands - 1}), band -> {bucket_expr})"
    )
    entries = distinct_docs.selectExpr(
        "doc_id", f"posexplode({bucket_array_expr}) AS (band, bucket)"
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    return join_dimension(entries, shared_buckets.hint("shuffle_hash"), "bucket")


def _compare_signatures(
    settings: NearDedupSettings, batch: pa.RecordBatch, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Compare signatures between each tile's first and last chunks, which may be the same chunk.

    Yields the row indices of both chunks, a mask of matching hash values, and the match count per
    pair. The count is 0 for pairs in the same cluster or below ``min_agreement``.
    """
    cluster_ids = batch["class_id"].to_numpy()
    chunks = batch["chunk"].to_numpy()
    signatures = (
        to_utf8_buffer(batch["signature"])[0].view(np.uint16).reshape(len(batch), -1)
    )
    for rows in np.split(np.arange(len(batch)), starts[1:]):
        left, right = (
            rows[chunks[rows] == chunks[boundary]] for boundary in rows[[0, -1]]
        )
        matches = signatures[left, None] == signatures[right]
        counts = matches.sum(axis=2, dtype=np.uint16) * (
            cluster_ids[left, None] != cluster_ids[right]
        )
        yield left, right, matches, counts * (counts >= settings.min_agreement)


def _compare_in_tiles(members: DataFrame, compare: Callable, schema: str) -> DataFrame:
    members = members.select("tile", "chunk", "doc_id", "class_id", "band", "signature")
    partitioned = repartition_across_cluster(members, "tile").sortWithinPartitions(
        "tile", "chunk", "doc_id"
    )
    return partitioned.mapInArrow(
        lambda batches: starmap(compare, align_batches_to_groups(batches, "tile")),
        schema,
    )


def _find_best_candidates(
    members: DataFrame, signatures: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Select each document's best candidate with a smaller id and its best with a larger id."""

    def select_best_matches(
        batch: pa.RecordBatch, starts: np.ndarray
    ) -> pa.RecordBatch:
        doc_ids = batch["doc_id"].to_numpy()
        best_matches = []
        for rows, _, _, counts in _compare_signatures(settings, batch, starts):
            for triangle in (np.tril(counts), np.triu(counts)):
                best_matches.append(
                    [
                        doc_ids[rows],
                        doc_ids[rows[triangle.argmax(axis=1)]],
                        triangle.max(axis=1),
                    ]
                )
        columns = [
            np.concatenate(parts, dtype=np.int64) for parts in zip(*best_matches)
        ]
        return pa.record_batch(columns, ["doc_id", "other_id", "agreement"]).filter(
            columns[2] > 0
        )

    chunk_expr = f"pmod(xxhash64(bucket, doc_id), ceil(members / {CHUNK_DOCUMENTS}))"
    tiles = members.join(signatures, "doc_id").selectExpr(
        "*",
        "doc_id AS class_id",
        f"{chunk_expr} AS chunk",
        f"xxhash64(bucket, {chunk_expr}) AS tile",
    )
    best_match_cols = (
        expr(
            f"max(struct(agreement, other_id)) FILTER (WHERE other_id {op} doc_id)"
        ).other_id
        for op in "<>"
    )
    candidates = (
        _compare_in_tiles(
            tiles,
            select_best_matches,
            "doc_id bigint, other_id bigint, agreement bigint",
        )
        .groupBy(col("doc_id").alias("tile"))
        .agg(array_compact(array(*best_match_cols)).alias("best"))
        .selectExpr("*", "explode(array_append(best, tile)) AS doc_id")
    )
    partners_expr = "IF(doc_id = tile, best, array()) AS partners"
    return candidates.selectExpr("tile", "doc_id", "doc_id AS class_id", partners_expr)


def _find_remaining_candidates(
    members: DataFrame, signatures: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Generate all cross-cluster candidate pairs that share a bucket and meet ``min_agreement``.

    The largest cluster in a bucket gets its own chunks, which need no comparison with each other.
    """

    def generate_candidates(
        batch: pa.RecordBatch, starts: np.ndarray
    ) -> pa.RecordBatch:
        bands, pairs = batch["band"].to_numpy(), []
        for left, right, matches, counts in _compare_signatures(
            settings, batch, starts
        ):
            left_idx, right_idx = np.nonzero(counts * (left[:, None] < right))
            # Deduplicate pairs that share several buckets: emit only for the first matching band.
            band_matches = matches[left_idx, right_idx].reshape(
                -1, settings.bands, settings.band_size
            )
            is_first_band = band_matches.all(axis=2).argmax(axis=1) == bands[left[0]]
            pairs.append(
                [left[left_idx[is_first_band]], right[right_idx[is_first_band]]]
            )
        left_idx, right_idx = np.hstack(pairs)
        partners = to_list_array(
            batch["doc_id"].take(right_idx), np.bincount(left_idx, minlength=len(batch))
        )
        candidates = batch.select(["tile", "doc_id", "class_id"]).append_column(
            "partners", partners
        )
        return candidates.take(np.union1d(left_idx, right_idx))

    cluster_sizes = members.groupBy("bucket", "members", "class_id").count()
    multi_cluster_buckets = (
        cluster_sizes.groupBy("bucket", "members")
        .agg(F.max(struct("count", "class_id")).alias("largest"))
        .filter("largest.count < members")
        .selectExpr(
            "bucket",
            "largest.class_id AS major_class",
            f"ceil((members - largest.count) / {CHUNK_DOCUMENTS}) AS minors",
            f"ceil(largest.count / {CHUNK_DOCUMENTS}) AS majors",
        )
    )
    hash_expr = "xxhash64(bucket, doc_id)"
    is_major = "class_id = major_class"
    tiles = (
        join_dimension(members, multi_cluster_buckets, "bucket")
        .join(signatures, "doc_id")
        .selectExpr(
            "*",
            f"IF({is_major}, minors + pmod({hash_expr}, majors), pmod({hash_expr}, minors)) AS chunk",
            f"explode(sequence(0, minors - 1 + IF({is_major}, 0, majors))) AS met",
        )
        .withColumn(
            "tile", expr("xxhash64(bucket, least(chunk, met), greatest(chunk, met))")
        )
    )
    return _compare_in_tiles(
        tiles,
        generate_candidates,
        "tile long, doc_id long, class_id long, partners array<long>",
    )


def _confirm(
    proposals: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return cluster edges for candidate pairs whose full-text similarity meets the threshold.

    Every id in ``partners`` must have its own row in the same ``tile``.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, starts in align_batches_to_groups(batches, "tile"):
            tiles = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=len(batch))
            )
            doc_ids, doc_indices = np.unique(
                batch["doc_id"].to_numpy(), return_inverse=True
            )
            left_idx = pc.list_parent_indices(batch["partners"]).to_numpy()
            lookup_keys = encode_pairs(
                tiles[left_idx], np.searchsorted(doc_ids, batch["partners"].flatten())
            )
            # A candidate's doc_id may match multiple rows.
            low, high = np.searchsorted(
                encode_pairs(tiles, doc_indices), [lookup_keys, lookup_keys + 1]
            )
            pairs = np.array(
                [np.repeat(left_idx, high - low), expand_ranges(low, high - low)]
            )
            scores = compute_similarities(batch["text"], settings.shingle_words, *pairs)
            edges = batch["class_id"].to_numpy()[pairs[:, scores >= settings.threshold]]
            yield pa.record_batch(
                list(np.unique(edges, axis=1)), ["class_id", "other_id"]
            )

    proposals = materialize(proposals)
    with_texts = join_dimension(
        proposals, bloom_prefilter(texts, proposals, "doc_id"), "doc_id"
    )
    partitioned = repartition_across_cluster(with_texts, "tile").sortWithinPartitions(
        "tile", "doc_id"
    )
    return partitioned.mapInArrow(verify_candidates, "class_id bigint, other_id bigint")


def _with_cluster_id(df: DataFrame, clusters: DataFrame, id_col: str) -> DataFrame:
    joined = join_dimension(df, clusters.toDF(id_col, "class_id"), id_col, "left")
    return joined.withColumn("class_id", coalesce("class_id", id_col))


def _cluster_texts(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each distinct ``doc_id`` with its ``class_id`` and its number of ``rows``."""
    schema = "doc_id bigint, fingerprint binary, signature binary"
    hashed_docs = materialize(
        texts.mapInArrow(partial(_compute_minhash_batches, settings), schema)
    )
    distinct_docs = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
        )
    )
    signatures = distinct_docs.drop("fingerprint")
    members = materialize(_find_bucket_members(distinct_docs, settings))
    canonical_ids = distinct_docs.selectExpr("fingerprint", "doc_id AS other_id")
    duplicate_edges = join_dimension(hashed_docs, canonical_ids, "fingerprint").select(
        "doc_id", "other_id"
    )

    edges = _confirm(
        _find_best_candidates(members, signatures, settings), texts, settings
    )
    clusters = connected_components(edges)
    members = materialize(_with_cluster_id(members, clusters, "doc_id"))
    edges = _confirm(
        _find_remaining_candidates(members, signatures, settings), texts, settings
    )
    clusters = connected_components(edges.union(clusters).union(duplicate_edges))
    return _with_cluster_id(
        hashed_docs.groupBy("doc_id").agg(count("*").alias("rows")), clusters, "doc_id"
    )


def _cluster_documents(documents: DataFrame, settings: NearDedupSettings) -> DataFrame:
    texts = select_texts_with_ids(documents).withColumn("text", make_valid_utf8("text"))
    with text_session_config(documents.sparkSession):
        return materialize_and_cleanup(
            documents.sparkSession, lambda: _cluster_texts(texts, settings)
        )


def find_near_duplicate_clusters(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the ``class_id``, ``class_size`` and ``kept`` flag for each ``doc_id``.

    A cluster is identified by its smallest ``doc_id``, which is the document kept. A text shorter
    than one shingle matches only texts with the same words, and all null, empty and blank texts
    form one cluster. Rows that share an id count as one document. Rows with a null id and all
    other columns are dropped. Empty input returns an empty DataFrame.
    """
    clusters = _cluster_documents(documents, settings)
    cluster_sizes = clusters.groupBy("class_id").agg(count("*").alias("class_size"))
    return join_dimension(clusters, cluster_sizes, "class_id").selectExpr(
        "doc_id", "class_id", "class_size", "doc_id = class_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one row per cluster from ``find_near_duplicate_clusters``, preserving all columns.

    If several rows share the kept id, one whose text sorts first is retained. All rows with a null
    id are retained.
    """
    duplicates = _cluster_documents(documents, settings).filter(
        "doc_id != class_id OR rows > 1"
    )
    rows = documents.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    deduplicated = (
        sparse_left_join(rows, duplicates, "doc_id")
        .filter("class_id IS NULL")
        .select("row")
    )
    repeated_ids = duplicates.filter("doc_id = class_id")
    if not repeated_ids.isEmpty():
        rows_by_id = join_dimension(
            bloom_prefilter(rows, repeated_ids, "doc_id"), repeated_ids, "doc_id"
        ).groupBy("doc_id")
        canonical_rows = rows_by_id.agg(
            expr("min_by(row, coalesce(row.text, '')) AS row")
        )
        deduplicated = deduplicated.union(canonical_rows.select("row"))
    return deduplicated.select("row.*")

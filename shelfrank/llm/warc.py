"""Read and write WARC archives compressed per record with a shared Zstandard dictionary.

Every ``.warc.zst`` file begins with the dictionary in a skippable frame, and has one frame per
record. This allows random access by offset, while markup shared between pages is stored once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    isnotnull,
    map_from_entries,
    sha2,
    struct,
    substring,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm import warc_format
from shelfrank.llm.tables import sparse_left_join, hash_to_unit_interval
from shelfrank.llm.text import MEGABYTE, split_batches_by_bytes
from shelfrank.operators.joins import join_dimension
from shelfrank.sources.folder import Folder
from shelfrank.sources.scratch import materialize

EXTENSION = ".warc.zst"

_SAMPLE_BYTES = 32 << 10
_MIN_SAMPLES = 64
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives."""

    # Capture timestamp written to every record.
    date: str = "1970-01-01T00:00:00Z"
    # Payloads smaller than this are not deduplicated.
    min_revisit_bytes: int = 0
    dictionary_bytes: int = 110 << 10
    # Maximum number of pages sampled to train the dictionary, each truncated to 32 KiB.
    dictionary_records: int = 1000
    level: int = 3
    # Roll over to a new file once this size is reached.
    archive_bytes: int = 32 * MEGABYTE


def _with_original_page(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the id and URL of the first page with the same payload; null for that page itself."""
    hashed = pages.withColumn("digest", sha2("payload", 256))
    eligible = hashed.where(F.length("payload") >= min_bytes)
    digests = materialize(eligible.drop("payload"))
    originals = digests.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("first"), F.max("page_id").alias("last")
    )
    revisits = (
        join_dimension(digests, originals.where("first.page_id < last"), "digest")
        .where("page_id > first.page_id")
        .groupBy("page_id")
        .agg(map_from_entries(collect_set(struct("digest", "first"))).alias("firsts"))
    )
    original = when(isnotnull("firsts"), try_element_at("firsts", sha2("payload", 256)))
    return (
        sparse_left_join(pages, materialize(revisits), "page_id")
        .withColumn("first", original)
        .selectExpr(
            *pages.columns, "first.page_id AS original_id", "first.url AS original_url"
        )
    )


def _build_dictionary(pages: DataFrame, settings: ArchiveSettings) -> bytes:
    ids = pages.select("page_id").distinct()
    sort_key = hash_to_unit_interval("page_id") * ids.count()
    id_pool = ids.where(
        sort_key <= 2 * settings.dictionary_records + _MIN_SAMPLES
    ).orderBy(sort_key)
    sample = (
        pages.join(
            broadcast(id_pool.limit(settings.dictionary_records)),
            "page_id",
            "left_semi",
        )
        .groupBy("page_id")
        .agg(
            *(
                F.min(substring(c, 1, _SAMPLE_BYTES)).alias(c)
                for c in ("url", "payload")
            )
        )
    )
    rows = sample.toArrow().sort_by("page_id").to_pylist()
    records = [warc_format.format_record(page, settings.date) for page in rows]
    if not records:
        return b""
    # Dictionary training fails with too few samples but accepts duplicates, so repeat them.
    records *= math.ceil(_MIN_SAMPLES / len(records))
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=256, d=8, level=settings.level
    ).as_bytes()


def _compress_to_archives(
    records: DataFrame, dictionary: bytes, settings: ArchiveSettings
) -> DataFrame:
    """Compress each partition's records, returning one row per archive file."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            settings.level, zstd_dict, write_checksum=True
        )
        header = warc_format.make_skippable_frame(
            warc_format.DICTIONARY_MAGIC, dictionary
        )
        frames = bytearray()
        for batch in split_batches_by_bytes(batches, 4 * MEGABYTE, "payload"):
            for page in batch.to_pylist():
                frames += compressor.compress(
                    warc_format.format_record(page, settings.date)
                )
                if len(frames) >= settings.archive_bytes:
                    yield pa.record_batch({"content": [header + frames]})
                    frames.clear()
        if frames:
            yield pa.record_batch({"content": [header + frames]})

    return records.mapInArrow(compress, "content binary")


def write_archives(
    pages: DataFrame, path: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to the new folder ``path``.

    Payloads are deduplicated: the page with the smallest id gets a response record and the others
    get revisit records. The folder is published only after all files are complete. Null html
    becomes an empty payload, a missing URL becomes ``urn:page:<id>``, and duplicate rows produce
    duplicate records. Rows with a null id and all other columns are dropped. Empty input produces
    a folder with no records.
    """
    spark = pages.sparkSession
    pages = pages.where("page_id IS NOT NULL").selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    records = _with_original_page(pages, settings.min_revisit_bytes)
    files = _compress_to_archives(records, _build_dictionary(pages, settings), settings)

    def write(staging_path: str) -> None:
        # The text writer copies bytes verbatim to any file system and discards the output of failed
        # tasks. It requires a line separator, so use a skippable frame that decoders ignore.
        padding = warc_format.make_skippable_frame(warc_format.PADDING_MAGIC).decode()
        writer = files.selectExpr("string(content)").write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(staging_path, compression="none", lineSep=padding)
        folder = Folder(spark, staging_path)
        for index, name in enumerate(folder.names()):
            (folder / name).rename(folder / f"pages-{index:06}{EXTENSION}")

    Folder(spark, path).publish(write)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_archives``, validating every length, checksum and digest.

    A revisit has a null ``payload``; its ``original_record_id`` references the record that stores
    it. Each row includes the record's ``archive`` path, byte ``offset`` and ``stored_bytes``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_format.parse_record(record)
            | {"archive": archive_path, "offset": offset, "stored_bytes": length}
            for batch in batches
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            )
            for offset, length, record in warc_format.read_frames(
                memoryview(content.as_buffer())
            )
        )
        for rows in batched(records, 256):
            yield pa.RecordBatch.from_pylist(list(rows), _RECORDS_SCHEMA)

    files = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{EXTENSION}")
    return files.select("path", "content").mapInArrow(
        parse, from_arrow_schema(_RECORDS_SCHEMA)
    )


def index_records(records: DataFrame) -> DataFrame:
    """Return record metadata, resolving each revisit's payload size and ``refers_to`` page id."""
    metadata = materialize(
        records.selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            "coalesce(original_record_id, record_id) AS holder",
            "stored_bytes",
        )
    )
    responses = metadata.where("record_type = 'response'")
    originals = responses.selectExpr(
        "holder", "payload_bytes", "page_id AS refers_to"
    ).distinct()
    revisits = metadata.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = join_dimension(revisits, originals, "holder", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "stored_bytes",
    )

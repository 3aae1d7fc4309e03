"""Exact document deduplication as a stateful streaming query.

State is keyed by text digest, stored in RocksDB and never expires. It holds no text, only the id
and the locator (file and row) of the first document with that digest. A later document with the
same digest is a hit (a candidate duplicate): both texts are fetched and compared byte for byte, so
a hash collision never produces a false duplicate. Input files must therefore not be moved, deleted
or modified.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from shelfrank.llm.tables import select_texts_with_ids, bloom_prefilter
from shelfrank.operators.joins import join_dimension
from shelfrank.session import configured
from shelfrank.sources.folder import Folder
from shelfrank.sources.scratch import materialize, new_scratch_path
from shelfrank.streaming.runner import Pace, read_parquet_stream, run_foreach_batch

_DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# other_text is set only on a collision, when the text differs from the first one with its digest.
_DEDUP_LOG_SCHEMA = "doc_id bigint, text_sha256 string, other_text string"
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition's state store preallocates tens of megabytes of disk while empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _select_texts_with_locators(source_df: DataFrame) -> DataFrame:
    locator_cols = col("_metadata.file_path").alias("file"), col(
        "_metadata.row_index"
    ).alias("row")
    return select_texts_with_ids(source_df, *locator_cols)


def _emit_documents_and_state(stream_df: DataFrame, digest_bytes: int) -> DataFrame:
    """Emit each micro-batch's documents along with the state row for each of their digests."""
    docs_df = (
        _select_texts_with_locators(stream_df)
        .withColumn("text_sha256", sha2("text", 256))
        .drop("text")
    )
    digest = unhex(substring("text_sha256", 1, 2 * digest_bytes))
    docs_df = docs_df.withColumn("digest", digest)
    # The batch timestamp is checkpointed, so a replay picks the same first document.
    state_entry = struct(current_timestamp().alias("since"), "doc_id", "file", "row")
    state_df = (
        docs_df.withColumn("entry", state_entry)
        .groupBy("digest")
        .agg(F.min("entry").alias("first"))
    )
    return docs_df.unionByName(state_df, allowMissingColumns=True)


def _fetch_texts(spark: SparkSession, locators: DataFrame) -> DataFrame:
    """Read the texts at the given locators, scanning only the files they reference."""
    paths = [unquote(row.file) for row in locators.select("file").distinct().collect()]
    if not paths:
        return locators.withColumn("text", lit(""))
    escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    texts_df = _select_texts_with_locators(
        spark.read.schema(_DOCUMENTS_SCHEMA).parquet(*escaped_paths)
    ).drop("doc_id")
    return materialize(bloom_prefilter(texts_df, locators, "file", "row"))


def _check_hits(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Verify a micro-batch's digest hits against the source texts and return its dedup log rows."""
    state_df = batch.filter("first IS NOT NULL").selectExpr(
        "digest", "first.file AS first_file", "first.row AS first_row"
    )
    docs_df = materialize(
        join_dimension(batch.filter("first IS NULL").drop("first"), state_df, "digest")
    )
    is_hit = expr("file != first_file OR row != first_row")
    hits_df = docs_df.filter(is_hit)
    texts_df = _fetch_texts(
        spark,
        hits_df.select("file", "row").union(hits_df.select("first_file", "first_row")),
    )
    first_texts_df = texts_df.selectExpr(
        "file AS first_file", "row AS first_row", "text AS first_text"
    )
    hits_df = join_dimension(hits_df, texts_df, ["file", "row"], "left")
    hits_df = join_dimension(
        hits_df, first_texts_df, ["first_file", "first_row"], "left"
    )
    other_text_expr = """
        CASE WHEN text = first_text THEN NULL
             WHEN text != first_text THEN text
             ELSE raise_error(concat('A delivered file has changed: ', first_file)) END"""
    verified_df = hits_df.selectExpr(
        "doc_id", "text_sha256", f"{other_text_expr} AS other_text"
    )
    return verified_df.union(
        docs_df.filter(~is_hit).selectExpr("doc_id", "text_sha256", "NULL")
    )


def _build_duplicate_groups(log_df: DataFrame) -> DataFrame:
    log_df = log_df.selectExpr("doc_id", "struct(text_sha256, other_text) AS content")
    groups_df = log_df.groupBy("content").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return join_dimension(log_df, groups_df, "content").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "content.text_sha256",
    )


def stream_exact_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    pace: Pace = Pace(),
    digest_bytes: int = 16,
) -> DataFrame:
    """Ingest new Parquet files from ``documents`` and group all documents seen so far by text.

    Among identical texts, the document with the largest id is kept. The result has the columns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. State and the dedup log
    are stored under ``output``, and later calls resume from them. A shorter digest reduces state
    size and causes more collisions, but does not change the result.

    A null text is treated as empty. Duplicate rows are each counted and share the same ``kept``
    value. Rows with a null id and all other columns are dropped. The result is empty if there are
    no input files.
    """
    output_dir = Folder(spark, output)
    log_dir = output_dir / "ledger"

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        # Writing the batch commits the state. Read it back through the caller's session, because
        # a stateful query's own session disables adaptive execution, which splits skewed keys.
        scratch_path = new_scratch_path(spark, "batch")
        batch.write.parquet(scratch_path)
        if not (log_dir / batch_label).exists():
            staged_df = spark.read.schema(batch.schema).parquet(scratch_path)
            (log_dir / batch_label).publish_table(_check_hits(spark, staged_df))

    with configured(spark, _ROCKSDB_STATE_CONFIG):
        stream_df = read_parquet_stream(spark, documents, _DOCUMENTS_SCHEMA, pace)
        settings = {"job": "copies", "source": documents, "digest_bytes": digest_bytes}
        run_foreach_batch(
            _emit_documents_and_state(stream_df, digest_bytes),
            output_dir,
            pace,
            process_batch,
            **settings,
        )
    if not log_dir.exists():
        return _build_duplicate_groups(spark.createDataFrame([], _DEDUP_LOG_SCHEMA))
    return _build_duplicate_groups(
        spark.read.schema(_DEDUP_LOG_SCHEMA).parquet(
            log_dir.path, recursiveFileLookup=True
        )
    )

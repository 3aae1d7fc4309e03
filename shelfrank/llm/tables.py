"""DataFrame operations that avoid shuffling long texts and mitigate skew from hot keys."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from shelfrank.operators.joins import join_dimension
from shelfrank.session import configured

# Rows in the broadcast Bloom filter, which stays selective up to about ten million keys.
BLOOM_FILTER_WORDS = 1 << 20
MIN_SALT_BUCKETS = 256
ROWS_PER_SALT_BUCKET = 1_000_000


def text_session_config(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes the session for text processing.

    Batches are kept small, as thousands of texts at a time strain executor memory on and off heap.
    Dictionary encoding is disabled, as it does not help the texts and hashes in scratch tables.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "3500k",
        "spark.sql.parquet.columnarReaderBatchSize": "512",
        "parquet.enable.dictionary": "false",
    }
    return configured(spark, settings)


def select_texts_with_ids(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id. Null text becomes empty."""
    return documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )


def hash_to_unit_interval(key: str) -> Column:
    """Return a repeatable, pseudo-random number between 0 and 1 for each value of ``key``."""
    return pmod(xxhash64(lit("lottery"), key), lit(1 << 52)) / (1 << 52)


def _with_bloom_match(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a Bloom filter flag ``_maybe``, false only if the row's key is not in ``lookup_df``."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_idx = expr(f"pmod({key_hash} >> 18, {BLOOM_FILTER_WORDS})")
    mask = expr(
        " | ".join(f"shiftleft(1L, int({key_hash} >> {n} & 63))" for n in (0, 6, 12))
    )
    bloom_filter = lookup_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_idx == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return probed.withColumn("_maybe", might_match).drop("_word", "_bits")


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose key is in ``lookup_df``, plus some false positives, without shuffling ``df``.

    The Bloom filter has a fixed size, so more keys only raise the false positive rate.
    """
    return _with_bloom_match(df, lookup_df, keys).filter("_maybe").drop("_maybe")


def sparse_left_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left-join ``lookup_df`` when few rows match. Bloom filter misses bypass the shuffle."""
    probed = _with_bloom_match(df, lookup_df, keys)
    joined = join_dimension(probed.filter("_maybe"), lookup_df, keys, "left")
    return joined.unionByName(
        probed.filter("NOT _maybe"), allowMissingColumns=True
    ).drop("_maybe")


def rank_within_key(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    tiebreaker: str,
    max_rows_per_key: int,
) -> DataFrame:
    """Add a zero-based ``rank`` within each key, in a deterministic pseudo-random order.

    Each key's rows are salted by a hash of ``order_cols`` into buckets that are ranked separately;
    ``tiebreaker`` orders otherwise equal rows. ``max_rows_per_key`` sets the number of buckets.
    ``df`` is read twice.
    """
    num_buckets = max(MIN_SALT_BUCKETS, max_rows_per_key // ROWS_PER_SALT_BUCKET)
    salted = df.withColumn(
        "_lot", pmod(xxhash64(lit("rank"), *order_cols), lit(num_buckets))
    )
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("_lot")) - col("count")
    bucket_offsets = (
        salted.groupBy(key, "_lot").count().select(key, "_lot", offset.alias("_before"))
    )
    local_rank = (
        row_number().over(
            Window.partitionBy(key, "_lot").orderBy(*order_cols, tiebreaker)
        )
        - 1
    )
    ranked = salted.withColumn("rank", local_rank).join(bucket_offsets, [key, "_lot"])
    return ranked.withColumn("rank", col("rank") + col("_before")).drop(
        "_lot", "_before"
    )

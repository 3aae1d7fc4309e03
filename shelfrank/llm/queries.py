"""Predefined queries that apply each corpus operator to a whole table.

Each takes a session and a directory with ``documents``, ``embeddings`` and ``pages`` as Parquet.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from shelfrank.llm import packing, piece_codec, sharding, warc
from shelfrank.llm.exact_dedup import stream_exact_duplicates
from shelfrank.llm.language import fit_language_model
from shelfrank.llm.likelihood import score_documents
from shelfrank.llm.line_dedup import deduplicate_lines
from shelfrank.llm.near_dedup import find_near_duplicate_clusters
from shelfrank.llm.prefix_forest import find_nearest_neighbours
from shelfrank.llm.tables import select_texts_with_ids
from shelfrank.llm.vocabulary import Vocabulary
from shelfrank.sources.scratch import materialize, new_scratch_path

SEQUENCE_TOKENS = 2048
NUM_NEIGHBOURS = 20
QUERY_ID_INTERVAL = 20
NUM_SHARDS = 24
# Bytes a shard stores per document in addition to its text.
RECORD_OVERHEAD_BYTES = 8
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, with a CRC-32 of their ids."""
    path = _vocabulary_path(tokenizer_dir, BYTE_TOKENIZER_FILE)
    pieces = packing.tokenize_pieces(documents, path, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and a position within it."""
    pieces = tokenize_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of every twentieth id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {QUERY_ID_INTERVAL} = 0"), NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document's likelihood, holding out a fifth of them from training."""
    vocabulary = Vocabulary.load(
        _vocabulary_path(tokenizer_dir, SENTENCEPIECE_MODEL_FILE)
    )
    return score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, _is_in_fold(1, 5)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents and group those with identical texts."""
    return stream_exact_duplicates(
        spark, f"{data_dir}/documents.parquet", new_scratch_path(spark, "copies")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed WARC files, then read them back and index the records."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.index_records(warc.read_archives(spark, path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into shards of similar byte size, co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null, as this method does not define
    which shard a document would be assigned to if one more were added.
    """
    entries = materialize(
        select_texts_with_ids(read_table(spark, data_dir, "documents")).selectExpr(
            "doc_id",
            f"bigint(octet_length(text)) + {RECORD_OVERHEAD_BYTES} AS size",
            "crc32(text) AS text_crc32",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    links = sharding.link_by_key(entries, "digest")
    settings = sharding.ShardSettings(NUM_SHARDS)
    entries = entries.drop("digest").withColumn("law", lit("bytes"))
    assignments = sharding.assign_shards(entries, links, settings)
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its near-duplicate cluster."""
    return find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, then decode them to check the round trip."""
    vocabulary = Vocabulary.load(
        _vocabulary_path(tokenizer_dir, SENTENCEPIECE_MODEL_FILE)
    )
    documents = read_table(spark, data_dir, "documents")
    return piece_codec.encode_and_decode(documents, vocabulary).selectExpr(
        "doc_id",
        "ids",
        "bigint(coalesce(array_size(ids), 0)) AS n_ids",
        "decoded",
        "decoded <=> text AS round_trip",
    )

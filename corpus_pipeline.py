"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the table directory. All
stages but the last preserve the input columns. Every stage returns an empty DataFrame for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfrank.llm.language import fit_language_model, filter_by_language
from shelfrank.llm.line_dedup import drop_duplicate_lines
from shelfrank.llm.near_dedup import drop_near_duplicates
from shelfrank.llm.packing import pack_pieces
from shelfrank.llm.queries import SEQUENCE_TOKENS, tokenize_with_checksums, read_table
from shelfrank.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.65


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop low-confidence texts.

    Null texts and texts with no letters are dropped. Unlabelled and duplicate rows are filtered
    like any other row.
    """
    return filter_by_language(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no lines.

    ``n_chars`` is recomputed. Null texts, empty texts and rows with a null id pass through.
    """
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the smallest id in each cluster of near-duplicates.

    Null and empty texts form a single cluster. Rows with a null id pass through.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence and its token ``ids``.

    A null or empty text becomes a single end token. Rows with a null id are dropped, and duplicate
    rows are each packed.
    """
    packed_df = pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

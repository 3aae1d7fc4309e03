"""Document likelihood under a unigram model of subword pieces.

Each text is split into words, with ASCII letters lowercased and a whitespace marker before each
word, followed by an end-of-text (EOS) token. Its probability is the sum over all segmentations into
pieces. Pieces never cross word boundaries, so that sum factorises over words, and the forward
algorithm runs once per distinct word in the corpus.

The pieces and their initial scores come from an existing vocabulary. Each expectation-maximisation
(EM) iteration weights all segmentations of the training words by the current scores and
re-estimates the scores from the expected piece counts. The set of pieces never changes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log2,
    sequence,
)

from shelfrank.functions.arrays import encode_pairs, run_length_encode
from shelfrank.llm.lattice import SLICE_BYTES, Lattice
from shelfrank.llm.tables import select_texts_with_ids, text_session_config
from shelfrank.llm.text import MEGABYTE, split_batches_by_bytes
from shelfrank.llm.vocabulary import Vocabulary
from shelfrank.operators.joins import join_dimension, repartition_across_cluster
from shelfrank.sources.scratch import materialize, materialize_and_cleanup

# The most frequent short words are broadcast and aggregated map-side. All others are joined.
COMMON_WORDS = 400_000
COMMON_WORD_BYTES = 32
# Weight of the prior (the vocabulary's original scores), as a total pseudo-count of pieces.
PRIOR_PIECES = 10_000

_METRIC_COLUMNS = ["n_tokens", "n_known", "base_score", "score", "vocabulary_score"]
_DOCUMENT_COLUMNS = ["doc_id", "held_out", "text_hash"]


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and dictionary code of every word occurrence, and the dictionary."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    non_empty = codes != words.dictionary.index("").as_py()
    return (
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
        codes[non_empty],
        words.dictionary,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the words of all documents with their counts in the training documents."""
    for batch in split_batches_by_bytes(batches, 8 * MEGABYTE):
        rows, codes, words = _dictionary_encode_words(batch["text"])
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        counts = np.bincount(codes[is_train[rows]], minlength=len(words))
        yield pa.record_batch({"word": words, "n": counts})


def _reestimate_scores(
    words: DataFrame,
    eos_count: int,
    vocabulary: Vocabulary,
    scores: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Run one EM iteration. The last entry of ``scores`` is the EOS score."""

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(scores))
        for batch in split_batches_by_bytes(batches, SLICE_BYTES, "word"):
            lattice = Lattice(vocabulary, batch["word"], b" ")
            piece_counts += lattice.expected_uses(scores, batch["n"].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    expected_counts = words.filter("n > 0").mapInArrow(
        e_step, "piece bigint, uses double"
    )
    totals = expected_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = PRIOR_PIECES * np.exp(prior)
    counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    counts[-1] += eos_count
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum())


def _collect_common_words(word_metrics: DataFrame) -> pa.Table:
    """Collect up to ``COMMON_WORDS`` of the most frequent short words without a global sort."""
    short_words = word_metrics.filter(
        f"n > 0 AND octet_length(word) <= {COMMON_WORD_BYTES}"
    )
    bucket = floor(8 * log2("n"))
    histogram = (
        short_words.groupBy(bucket.alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    top_buckets = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= COMMON_WORDS
    ]
    return (
        short_words.filter(bucket.isin(top_buckets.tolist()))
        .drop("n")
        .toArrow()
        .combine_chunks()
    )


def _sum_word_metrics(texts: DataFrame, word_metrics: DataFrame) -> DataFrame:
    """Sum the word metrics per document, and count each row's occurrences as ``copies``."""
    common_words = _collect_common_words(word_metrics)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each document yields one row with a null word, holding the subtotals of its common words.
        for batch in split_batches_by_bytes(batches, 8 * MEGABYTE):
            rows, codes, words = _dictionary_encode_words(batch["text"])
            common_indices = (
                pc.index_in(words, common_words["word"]).fill_null(-1).to_numpy()[codes]
            )
            is_rare = common_indices < 0
            pairs, counts = run_length_encode(
                np.sort(encode_pairs(rows[is_rare], codes[is_rare]))
            )
            rows = rows[~is_rare]
            common_indices = common_indices[~is_rare]
            doc_indices = np.append(np.arange(len(batch)), pairs >> 32)
            result = batch.select(_DOCUMENT_COLUMNS).take(doc_indices)
            word_arrays = [
                pa.nulls(len(batch), words.type),
                words.take(pairs & 0xFFFFFFFF),
            ]
            result = result.append_column("word", pa.concat_arrays(word_arrays))
            result = result.append_column(
                "times", np.append(np.ones(len(batch), int), counts)
            )
            for name in _METRIC_COLUMNS:
                sums = np.bincount(
                    rows,
                    common_words[name].to_numpy()[common_indices],
                    len(doc_indices),
                )
                result = result.append_column(f"common_{name}", sums.astype(np.float64))
            yield result

    schema = (
        "doc_id bigint, held_out boolean, text_hash int, word string, times bigint, "
    )
    schema += ", ".join(f"common_{name} double" for name in _METRIC_COLUMNS)
    partials = texts.withColumn("text_hash", F.hash("text")).mapInArrow(
        pre_aggregate, schema
    )
    # Key the subtotal rows by doc_id to avoid skew. The leading space ensures they match no word.
    partials = partials.withColumn("key", coalesce("word", concat(lit(" "), "doc_id")))
    joined = join_dimension(
        partials, word_metrics.withColumnRenamed("word", "key").drop("n"), "key", "left"
    )
    sums = (
        expr(f"sum(coalesce(times * {name}, common_{name})) AS {name}")
        for name in _METRIC_COLUMNS
    )
    return joined.groupBy(_DOCUMENT_COLUMNS).agg(
        count_if(isnull("word")).alias("copies"), *sums
    )


def _score_texts(
    texts: DataFrame, vocabulary: Vocabulary, iterations: int
) -> DataFrame:
    partial_counts = texts.mapInArrow(_count_words, "word string, n bigint").filter(
        "word != ''"
    )
    words = materialize(
        repartition_across_cluster(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word"
        )
    )
    eos_count = texts.filter("NOT held_out").count()
    num_tokens, num_types = words.selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 0)"
    ).first()
    num_tokens, num_types = num_tokens + eos_count, num_types + (eos_count > 0)

    # Initialise the EOS probability to that of an average piece.
    prior = np.append(vocabulary.scores, -math.log(len(vocabulary.scores)))
    learned = prior = prior - np.logaddexp.reduce(prior)
    for _ in range(iterations):
        learned = _reestimate_scores(words, eos_count, vocabulary, learned, prior)

    def compute_metrics(counts, log_learned, log_prior) -> dict[str, np.ndarray]:
        baseline = np.log10((counts + 0.5) / (num_tokens + 0.5 * (num_types + 1)))
        scores = baseline, log_learned / math.log(10), log_prior / math.log(10)
        return dict(
            zip(_METRIC_COLUMNS, (np.ones(len(counts)), 1.0 * (counts > 0), *scores))
        )

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES, "word"):
            lattice = Lattice(vocabulary, batch["word"], b" ")
            metrics = compute_metrics(
                batch["n"].to_numpy(), *map(lattice.log_marginals, (learned, prior))
            )
            yield pa.record_batch({"word": batch["word"], "n": batch["n"], **metrics})

    schema = "word string, n bigint, " + ", ".join(
        f"{name} double" for name in _METRIC_COLUMNS
    )
    sums = _sum_word_metrics(texts, materialize(words.mapInArrow(score_words, schema)))
    eos_metrics = compute_metrics(np.array([eos_count]), learned[-1:], prior[-1:])
    totals = {
        name: col(name) / col("copies") + eos_metrics[name].item()
        for name in _METRIC_COLUMNS
    }
    rows = sums.withColumns(totals).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return rows.select(
        "doc_id",
        "held_out",
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        lit(num_tokens).cast("bigint").alias("train_tokens"),
        *_METRIC_COLUMNS[2:],
    )


def score_documents(
    documents: DataFrame, vocabulary: Vocabulary, held_out: Column, iterations: int = 1
) -> DataFrame:
    """Score each document's full text, training on the rows where ``held_out`` is not true.

    ``score`` is the text's marginal log10 probability after ``iterations`` EM iterations, and
    ``vocabulary_score`` is the same under the vocabulary's original scores. ``base_score`` is a
    baseline: the log10 probability under a word-level unigram model with add-half smoothing.
    ``n_tokens`` counts the words plus EOS, ``n_known`` counts those seen in training, and
    ``train_tokens`` is the total number of training tokens.

    A null or empty text is scored as a single EOS token. Duplicate rows are each counted and each
    produce an output row. Rows with a null id are dropped, as are all other columns. Without
    training rows, the vocabulary's original scores are used.
    """
    texts = select_texts_with_ids(
        documents, coalesce(held_out, lit(False)).alias("held_out")
    )
    with text_session_config(documents.sparkSession):
        return materialize_and_cleanup(
            documents.sparkSession, lambda: _score_texts(texts, vocabulary, iterations)
        )

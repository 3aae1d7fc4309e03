"""Language identification by calibrated logistic regression on character n-grams."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from shelfrank.functions.arrays import from_matrix, to_list_array, to_matrix
from shelfrank.llm.ftrl import FtrlSettings, fit_temperature, fit_weights, log_softmax
from shelfrank.llm.ngrams import NUM_FEATURES, SLICE_BYTES, compute_idf, tf_idf
from shelfrank.llm.tables import (
    sparse_left_join,
    hash_to_unit_interval,
    text_session_config,
)
from shelfrank.llm.text import split_batches_by_bytes, slice_by_text_bytes
from shelfrank.operators.joins import collect_if_small
from shelfrank.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language classifier."""

    longest_ngram: int = 3
    # Maximum number of labelled documents sampled for training and calibration. The sample is
    # balanced across languages where possible, and one in ``calibration_every`` documents is held
    # out to fit the temperature.
    sample_rows: int = 20_000
    calibration_every: int = 5
    training: FtrlSettings = FtrlSettings()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends only on the number of languages."""

    languages: list[str]
    longest_ngram: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of logits per text, and a mask of the texts that contain a letter."""
        logits = np.zeros((len(texts), len(self.languages)))
        has_letter = np.zeros(len(texts), bool)
        for chunk in slice_by_text_bytes(SLICE_BYTES, texts):
            rows, features, values = tf_idf(texts[chunk], self.longest_ngram, self.idf)
            has_letter[chunk][rows] = True
            for column, weights in zip(logits[chunk].T, self.weights.T):
                column[:] = np.bincount(rows, values * weights[features], len(column))
        return logits, has_letter

    def identify(self, text: str | Column) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its probability, ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken alphabetically.
        """

        def predict(texts: pa.Array) -> pa.Array:
            logits, has_letter = self.logits(texts)
            probs = np.exp(log_softmax(logits / self.temperature)) * has_letter[:, None]
            probs = np.column_stack([np.zeros(len(texts)), probs])
            predicted = pa.array([UNDETERMINED, *self.languages]).take(
                probs.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [predicted, probs.max(axis=1)], ["lang", "score"]
            )

        return arrow_udf(predict, "struct<lang: string, score: double>")(text)


def _sample_documents(
    labelled: DataFrame, lang_counts: pa.Table, settings: LanguageSettings
) -> DataFrame:
    """Draw a bounded, stratified sample by id, so that only the sampled texts are shuffled."""
    labels = labelled.sparkSession.createDataFrame(
        lang_counts.append_column("label", pa.array(range(len(lang_counts))))
    )
    # Approximate rank of a document within its language, in random order.
    approx_rank = hash_to_unit_interval("doc_id") * col("count")
    sampled_ids = (
        labelled.select("doc_id", "lang")
        .join(broadcast(labels), "lang")
        .filter(approx_rank <= 2 * settings.sample_rows)
        .orderBy(approx_rank, "doc_id", "lang")
        .limit(settings.sample_rows)
    )
    interval = settings.calibration_every
    return (
        labelled.join(broadcast(sampled_ids.distinct()), ["doc_id", "lang"])
        .groupBy("doc_id", "label", "count")
        .agg(F.min("text").alias("text"))
        .selectExpr(
            "label",
            "text",
            "xxhash64(doc_id, label) AS turn",
            # Duplicate texts land in the same split, and very rare languages are never held out.
            f"count > {2 * interval} AND pmod(xxhash64(text), {interval}) = 0 AS calibrates",
        )
    )


def _build_examples(
    sample: DataFrame, longest_ngram: int, idf: np.ndarray
) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            rows, features, values = tf_idf(batch["text"], longest_ngram, idf)
            lengths = np.bincount(rows, minlength=len(batch))
            yield (
                batch.select(["label", "turn"])
                .append_column(
                    "features", to_list_array(features.astype(np.int32), lengths)
                )
                .append_column(
                    "values", to_list_array(values.astype(np.float32), lengths)
                )
            )

    schema = "label bigint, turn bigint, features array<int>, values array<float>"
    return sample.mapInArrow(vectorize, schema)


def _calibrate(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    def compute_logits(texts: pa.Array) -> pa.Array:
        return from_matrix(model.logits(texts)[0])

    logits = arrow_udf(compute_logits, "array<double>")("text").alias("logits")
    scored = sample.select("turn", "label", logits).toArrow().sort_by("turn")
    temperature = fit_temperature(
        to_matrix(scored["logits"]), scored["label"].to_numpy()
    )
    return replace(model, temperature=temperature)


def fit_language_model(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``.

    Document frequencies are computed over all labelled documents. Rows with a null id, a null
    label or no letters are ignored; if no rows remain, the model has no languages. Duplicate rows
    are sampled only once.
    """
    labelled = documents.select("doc_id", "text", "lang").dropna()
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    lang_counts = collect_if_small(labelled.groupBy("lang").count(), MAX_LANGUAGES)
    if lang_counts is None:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    lang_counts = lang_counts.sort_by("lang")
    longest_ngram = settings.longest_ngram
    with scratch_scope(documents.sparkSession), text_session_config(
        documents.sparkSession
    ):
        idf = compute_idf(labelled, longest_ngram)
        if not len(lang_counts):
            return LanguageModel([], longest_ngram, idf, np.zeros((NUM_FEATURES, 0)))
        sample = materialize(_sample_documents(labelled, lang_counts, settings))
        train = sample.filter("NOT calibrates")
        examples = _build_examples(train, longest_ngram, idf)
        weights = fit_weights(
            examples, train.count(), NUM_FEATURES, len(lang_counts), settings.training
        )
        model = LanguageModel(
            lang_counts["lang"].to_pylist(), longest_ngram, idf, weights
        )
        return _calibrate(model, sample.filter("calibrates"))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows classified as one of ``languages`` with at least ``min_score``.

    By default, all of the model's languages are allowed. Texts that are null or have no letters
    are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    is_allowed = prediction["lang"].isin(
        list(model.languages if languages is None else languages)
    )
    is_allowed &= prediction["score"] > 0
    # Send only the text column to Python, then join the full rows against the rejected hashes.
    rejected = documents.select("text").filter(
        ~is_allowed | (prediction["score"] < min_score)
    )
    with text_session_config(documents.sparkSession):
        rejected_keys = materialize(
            rejected.selectExpr("xxhash64(text) AS key", "true AS out").distinct()
        )
    rows = documents.selectExpr("xxhash64(text) AS key", "struct(*) AS row")
    return (
        sparse_left_join(rows, rejected_keys, "key")
        .filter("out IS NULL")
        .select("row.*")
    )

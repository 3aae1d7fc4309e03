"""SentencePiece unigram encoding (Viterbi segmentation) and decoding.

Both are row-wise operations with no shuffle, so duplicate rows and other columns have no effect.
With byte fallback, the encode/decode round trip is lossless.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfrank.functions.arrays import slice_by_size, to_list_array
from shelfrank.llm.lattice import SLICE_BYTES, Lattice
from shelfrank.llm.text import (
    MEGABYTE,
    split_batches_by_bytes,
    encode_by_word,
    remembering,
    slice_by_text_bytes,
)
from shelfrank.llm.vocabulary import Vocabulary

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TEXT_BATCH_BYTES = 2 * MEGABYTE


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    @remembering
    def segment_words(words: pa.Array) -> pa.ListArray:
        lattices = (
            Lattice(vocabulary, words[word_slice])
            for word_slice in slice_by_text_bytes(SLICE_BYTES, words)
        )
        segmentations = (lattice.best_pieces(vocabulary.scores) for lattice in lattices)
        return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *segmentations])

    def encode_texts(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for row_slice in slice_by_text_bytes(_TEXT_BATCH_BYTES, texts):
            ids = encode_by_word(texts[row_slice], segment_words, prefix=b" ")
            chunks.append(
                pc.if_else(
                    pc.equal(texts[row_slice], ""), pa.scalar([], _TOKEN_IDS_TYPE), ids
                )
            )
        return pa.concat_arrays(chunks)

    return encode_texts


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(vocabulary.surfaces, pa.binary())
    unknown_id = vocabulary.unknown_id

    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for row_slice in slice_by_size(lengths.astype(np.int64), MEGABYTE):
            flat_ids = id_lists[row_slice].flatten()
            in_vocabulary = pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(surfaces))
            )
            piece_bytes = surfaces.take(
                pc.if_else(in_vocabulary, flat_ids, unknown_id)
            ).fill_null(b"")
            raw_texts = pc.binary_join(
                to_list_array(piece_bytes, lengths[row_slice]), b""
            ).to_pylist()
            texts += [
                text.removeprefix(b" ").decode(errors="replace") for text in raw_texts
            ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return decode_pieces


def encode(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Return the piece ids of the most likely segmentation of the full text.

    A whitespace marker is prepended to the text and replaces each space. Out-of-vocabulary
    characters fall back to byte pieces, as do literal markers in the text so that decoding
    preserves them. Null input returns null, and an empty text returns an empty array.
    """

    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_make_encoder(vocabulary), batches)

    # Mark the UDF as nondeterministic so the optimiser does not re-evaluate it for each reference.
    return arrow_udf(encode_pieces, "array<int>").asNondeterministic()(text)


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, dropping the leading marker and converting the rest to spaces.

    Control pieces and null elements are skipped, out-of-vocabulary ids map to the unknown piece,
    and invalid UTF-8 bytes become replacement characters. A null array returns null.
    """
    return arrow_udf(_make_decoder(vocabulary), "string")(ids)


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, encoded ``ids`` and round-tripped ``decoded`` text.

    Equivalent to ``encode`` followed by ``decode``, but runs both in the same Python worker, a few
    megabytes at a time. Rows with a null id are processed normally. Empty input returns an empty
    DataFrame.
    """

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _make_encoder(vocabulary)
        decoder = _make_decoder(vocabulary)
        for batch in split_batches_by_bytes(batches, _TEXT_BATCH_BYTES):
            ids = encoder(batch["text"])
            yield batch.append_column("ids", ids).append_column("decoded", decoder(ids))

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        round_trip_batches, "doc_id bigint, text string, ids array<int>, decoded string"
    )

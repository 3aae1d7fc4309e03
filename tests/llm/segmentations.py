"""Brute-force segmentation and a synthetic unigram model for comparing encoders."""

import random
import struct
from collections.abc import Iterator
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from shelfrank.llm.vocabulary import Vocabulary


def enumerate_segmentations(
    vocabulary: Vocabulary, text: str
) -> Iterator[tuple[int, ...]]:
    """Yield every segmentation of the text, with byte fallback for out-of-vocabulary characters."""
    special_ids = {vocabulary.unknown_id, *vocabulary.byte_ids.tolist()}
    ids = {
        s.decode(): n
        for n, s in enumerate(vocabulary.surfaces)
        if s and n not in special_ids
    }

    def segment(suffix: str) -> Iterator[tuple[int, ...]]:
        if not suffix:
            yield ()
            return
        heads = [
            (n, [ids[suffix[:n]]])
            for n in range(1, len(suffix) + 1)
            if suffix[:n] in ids
        ]
        if suffix[0] not in ids:
            heads.append((1, vocabulary.byte_ids[list(suffix[0].encode())].tolist()))
        yield from (
            (*head, *tail) for size, head in heads for tail in segment(suffix[size:])
        )

    return segment(text)


def _encode_proto_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited Protocol Buffers field of fewer than 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(source_path: Path, output_dir: Path) -> str:
    """Write a unigram model with the source model's pieces and synthetic scores."""
    model = SentencePieceProcessor(model_file=str(source_path))
    rng = random.Random(0)
    fields = []
    type_checks = {2: model.is_unknown, 3: model.is_control, 6: model.is_byte}
    for n in range(model.get_piece_size()):
        piece_type = next(
            (type_id for type_id, has_type in type_checks.items() if has_type(n)), 1
        )
        score = -rng.randrange(1 << 7, 1 << 13) / 128
        score_and_type = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        fields.append(
            _encode_proto_field(
                1,
                _encode_proto_field(1, model.id_to_piece(n).encode()) + score_and_type,
            )
        )
    enable_byte_fallback = b"\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    fields += [
        _encode_proto_field(2, enable_byte_fallback),
        _encode_proto_field(3, preserve_whitespace),
    ]
    (output_dir / "unigram.model").write_bytes(b"".join(fields))
    return str(output_dir / "unigram.model")

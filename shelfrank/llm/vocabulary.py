"""Load the pieces and log probabilities of a pretrained SentencePiece model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from shelfrank.llm.trie import DoubleArrayTrie

WHITESPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and natural log probabilities, indexed by piece id."""

    surfaces: list[bytes]
    scores: np.ndarray
    trie: DoubleArrayTrie
    # Piece ids for bytes 0 to 255; empty if the model has no byte fallback.
    byte_ids: np.ndarray
    unknown_id: int

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a model file. Its normalisation rules are ignored, so text is tokenised as is.

        A unigram model's scores are its log probabilities. A BPE model stores integer ranks
        instead, which are converted to log probabilities using Zipf's law. Byte pieces and the
        unknown piece get the score of the rarest piece, and control pieces get zero probability.
        """
        model = SentencePieceProcessor(model_file=path)
        surfaces = []
        normal_piece_ids = {}
        byte_to_id = {}
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(
                    bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                )
                byte_to_id[surfaces[-1]] = piece_id
            elif model.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_SURFACE.encode())
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surfaces.append(b"")
            elif WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER):
                raise ValueError(f"The piece {piece!r} reaches across words.")
            else:
                surfaces.append(piece.replace(WHITESPACE_MARKER, " ").encode())
                normal_piece_ids[surfaces[-1]] = piece_id

        piece_scores = np.array([model.get_score(i) for i in normal_piece_ids.values()])
        if (piece_scores == piece_scores.round()).all():
            ranks = np.argsort(np.argsort(-piece_scores, kind="stable")) + 1
            piece_scores = -np.log(ranks * (1 / ranks).sum())
        byte_ids = np.array(
            [piece_id for _, piece_id in sorted(byte_to_id.items())], np.int32
        )
        scores = np.full(len(surfaces), -np.inf)
        scores[list(normal_piece_ids.values())] = piece_scores
        scores[byte_ids] = scores[model.unk_id()] = piece_scores.min()
        return cls(
            surfaces,
            scores,
            DoubleArrayTrie(normal_piece_ids),
            byte_ids,
            model.unk_id(),
        )

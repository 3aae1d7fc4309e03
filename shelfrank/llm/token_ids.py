"""Encode individual words as token ids using a Hugging Face ``tokenizers`` file."""

import json
import re
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from shelfrank.llm.text import MEGABYTE, slice_by_text_bytes

# The byte-level BPE pre-tokenizer regex, and the bytes that map to themselves in tokenizer files.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MAX_TIKTOKEN_WORD_BYTES = 1000


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the token ids of a plain byte-level BPE if they follow merge order, otherwise None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or not expected.items() <= pre_tokenizer.items()
    ):
        return None
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if merged != sorted(merged, key=model["vocab"].get):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }


class WordEncoder:
    """Encode words to the same token ids as ``tokenizers``.

    For a plain byte-level BPE, ordinary words use ``tiktoken``, which is several times faster. The
    encoder falls back to ``tokenizers`` where the two might differ: added tokens, very long words,
    and characters from U+0800 on, whose classes depend on the Unicode version. Each backend is
    initialized lazily by the first task that needs it.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        added_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._definition = tokenizer_json.encode()
        self._ranks = _extract_merge_ranks(config)
        self._unusual = (
            "|".join([r"[\xe0-\xff]", *added_patterns]) if self._ranks else ""
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._definition)

    @cached_property
    def _quickly(self) -> Callable[[str], list[int]]:
        kwargs = {
            "pat_str": _PRETOKENIZER_PATTERN,
            "mergeable_ranks": self._ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding("words", **kwargs).encode_ordinary

    def _faithfully(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def __call__(self, words: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.uint32())
        results = [pa.array([], list_type)]
        for chunk in (
            words[rows] for rows in slice_by_text_bytes(MEGABYTE // 4, words)
        ):
            is_too_long = pc.greater(pc.binary_length(chunk), _MAX_TIKTOKEN_WORD_BYTES)
            fallback_mask = pc.or_(
                is_too_long, pc.match_substring_regex(chunk, self._unusual)
            )
            ids = [
                (self._faithfully if use_fallback else self._quickly)(
                    word.decode(errors="replace")
                )
                for word, use_fallback in zip(
                    *(c.to_numpy(zero_copy_only=False) for c in (chunk, fallback_mask))
                )
            ]
            results.append(pa.array(ids, list_type))
        return pa.concat_arrays(results)

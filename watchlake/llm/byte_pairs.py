"""Byte-pair encoding with a ``tokenizers`` vocabulary file, splitting input at safe boundaries."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

from watchlake.llm.arrays import balanced_ranges, lengths_to_offsets
from watchlake.llm.words import is_space
from watchlake.llm.wordwise import WordwiseEncoder

_PUNCTUATION = b".,;:!?"

# Latin, Greek and Cyrillic lie below this code point; all Unicode versions agree on their letters.
_STABLE_CODE_POINT_LIMIT = 0x530
_MAX_WHITESPACE_CODE_POINT = 0x3000

# Limit the batch size: ``tokenizers`` uses a few hundred bytes per character while encoding.
_CHARACTERS_PER_CALL = 1 << 15

# Uses lookahead to match the last character in a run of letters (ASCII, kana, Han, Hangul) or digits.
_PRETOKEN_BOUNDARY_PATTERN = re.compile(
    r"[A-Za-zぁ-ゖァ-ヺ一-龥가-힣](?=[!-@\[-`{-~、。！，：；？])" r"|[0-9](?=[!-/:-~])"
)


def _endings(characters) -> np.ndarray:
    """Build a lookup table of the trailing byte pairs that may end in one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for character in characters:
        *prefix, last_byte = character.encode()[-2:]
        table[prefix[0] if prefix else slice(None), last_byte] = True
    return table


_ENDS_IN_SPACE = _endings(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)
_ENDS_IN_LETTER = _endings(
    filter(str.isalpha, map(chr, range(_STABLE_CODE_POINT_LIMIT)))
)


class BytePairEncoder(WordwiseEncoder):
    """Encode text to the same IDs as ``tokenizers``, with no added special tokens, truncation or padding.

    The byte-level pre-tokenizer always starts a new pre-token at the first whitespace after a
    non-whitespace character and at punctuation after a letter, so text is split at those points.
    Long spans with no such boundary, such as Chinese prose or encoded data, are split where a run
    of letters or digits ends. Splitting is disabled if the tokenizer config uses a different
    pre-tokenizer or any feature that depends on context across a boundary.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._may_cut = _supports_word_splitting(config)
        self._added = [token["content"] for token in config.get("added_tokens", ())]
        super().__init__(self._tokenizer.get_vocab_size())

    def boundaries(self, data: np.ndarray) -> np.ndarray:
        if not self._may_cut:
            return np.empty(0, np.int64)
        shifted = data[2:]
        space_indices = np.flatnonzero(is_space(shifted))
        punct_indices = np.flatnonzero(
            np.logical_or.reduce([shifted == byte for byte in _PUNCTUATION])
        )
        space_indices = space_indices[
            ~_ENDS_IN_SPACE[data[space_indices], data[space_indices + 1]]
        ]
        punct_indices = punct_indices[
            _ENDS_IN_LETTER[data[punct_indices], data[punct_indices + 1]]
        ]
        return np.concatenate([space_indices, punct_indices]) + 2

    def encode_words(self, words: list[str]) -> list[list[int]]:
        if not self._may_cut or max(map(len, words), default=0) <= _CHARACTERS_PER_CALL:
            return self._encoded(words)
        chunks_per_word = [list(self._parts(word)) for word in words]
        encoded_chunks = iter(self._encoded(list(chain.from_iterable(chunks_per_word))))
        return [
            list(chain.from_iterable(islice(encoded_chunks, len(chunks))))
            for chunks in chunks_per_word
        ]

    def _parts(self, word: str) -> Iterator[str]:
        """Yield roughly batch-sized chunks of ``word``, never splitting inside an added token."""
        start, end = 0, _CHARACTERS_PER_CALL
        while match := _PRETOKEN_BOUNDARY_PATTERN.search(word, end):
            end = match.end()
            if not any(
                t in word[max(end - len(t), 0) : end + len(t)] for t in self._added
            ):
                yield word[start:end]
                start, end = end, end + _CHARACTERS_PER_CALL
        yield word[start:]

    def _encoded(self, words: list[str]) -> list[list[int]]:
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        encode_batch = self._tokenizer.encode_batch_fast
        return [
            encoding.ids
            for start, stop in balanced_ranges(offsets, _CHARACTERS_PER_CALL)
            for encoding in encode_batch(words[start:stop], add_special_tokens=False)
        ]


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(_crosses_word_boundary, config.get("added_tokens", ())))
    )


def _crosses_word_boundary(token: dict) -> bool:
    contains_delimiter = any(
        c.isspace() or c in _PUNCTUATION.decode() for c in token["content"]
    )
    return (
        contains_delimiter or token["lstrip"] or token["rstrip"] or token["single_word"]
    )

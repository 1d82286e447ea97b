"""Shared tokenizer logic: pre-tokenization at safe boundaries and per-word caching of token ids."""

from __future__ import annotations

import hashlib
import os
from abc import ABC, abstractmethod
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from watchlake.llm.arrays import (
    balanced_ranges,
    lengths_to_offsets,
    pack_binary,
    expand_spans,
    unpack_binary,
)
from watchlake.llm.tasks import BATCH_BYTES, add_library_to_worker_path

# Per-worker cache limits on word count and word length: about 130 MB for typical text.
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 40


class WordwiseEncoder(ABC):
    """Encodes texts word by word, where a word is the span between two safe token boundaries."""

    def __init__(self, vocabulary_size: int) -> None:
        self.id_type = np.min_scalar_type(vocabulary_size)
        self._remembered: dict[bytes, bytes] = {}

    @abstractmethod
    def boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets where the text can be split without changing its tokenization."""

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids for each word in a list of distinct words."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets into it."""
        ids = [np.empty(0, self.id_type)]
        lengths = np.zeros(len(texts), np.int64)
        for indices, dict_ids, dict_offsets, text_offsets in self._batches(texts):
            token_counts = np.diff(dict_offsets)[indices]
            ids.append(dict_ids[expand_spans(dict_offsets[indices], token_counts)])
            lengths += np.diff(lengths_to_offsets(token_counts)[text_offsets])
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing its token id sequence."""
        lengths = np.zeros(len(texts), np.int64)
        for indices, _, dict_offsets, text_offsets in self._batches(texts):
            lengths += np.diff(
                lengths_to_offsets(np.diff(dict_offsets)[indices])[text_offsets]
            )
        return lengths

    def _batches(self, texts: pa.Array):
        """Encode words in batches balanced by byte size. A long text spans several batches.

        Each batch is dictionary-encoded. Yields each word's dictionary index, the token ids and
        offsets of the dictionary entries, and the per-text offsets into the batch's words.
        """
        data, offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self.boundaries(data)] = is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        words = pack_binary(data, split_points)
        text_offsets = np.searchsorted(split_points, offsets)
        for start, stop in balanced_ranges(split_points, BATCH_BYTES):
            dict_array = words[start:stop].dictionary_encode()
            dict_tokens = unpack_binary(
                self._ids_of(dict_array.dictionary), self.id_type
            )
            yield dict_array.indices.to_numpy(), *dict_tokens, np.clip(
                text_offsets, start, stop
            ) - start

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._remembered) > _REMEMBERED_WORDS:
            self._remembered.clear()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        encoded = pa.array(
            self.encode_words(
                [words[index].decode(errors="replace") for index in cache_misses]
            ),
            pa.large_list(pa.from_numpy_dtype(self.id_type)),
        )
        packed = pack_binary(encoded.values.to_numpy(), encoded.offsets.to_numpy())
        for index, ids in zip(
            cache_misses, packed.to_numpy(zero_copy_only=False), strict=True
        ):
            token_ids[index] = ids
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                self._remembered[words[index]] = ids
        return pa.array(token_ids, pa.large_binary())


class BroadcastEncoder:
    """Broadcasts a vocabulary file to the executors. Each worker builds one encoder from it."""

    def __init__(
        self, spark: SparkSession, kind: type[WordwiseEncoder], path: str
    ) -> None:
        add_library_to_worker_path(spark)
        content = Path(path).read_bytes()
        self._identity = kind, hashlib.sha256(content).digest()
        self._content = spark.sparkContext.broadcast(content)

    def __hash__(self) -> int:
        return hash(self._identity)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, BroadcastEncoder) and self._identity == other._identity

    @lru_cache(maxsize=1)
    def get(self) -> WordwiseEncoder:
        """Return this process's encoder, whose word cache persists across tasks."""
        return self._identity[0](self._content.value)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)

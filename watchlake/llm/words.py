"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts.

A word is a run of bytes other than space and U+0009 to U+000D. Words are compared by hash; the
collision probability for two distinct words is one in 2^64.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Spans up to this many bytes use vectorized hashing, eight bytes per step. Longer spans are hashed
# individually.
_SHORT_SPAN = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def lowercase_ascii(data: np.ndarray) -> np.ndarray:
    """Convert the ASCII letters A to Z to lowercase."""
    return data + between(data, "A", "Z").view(np.uint8) * np.uint8(32)


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of true values, splitting runs at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes in each span."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_bytes = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = (
        _splitmix64_finalize(first_bytes) + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )

    pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN))
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = lengths[pending] - offset
        next_bytes = (
            uint64_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _splitmix64_finalize(hashes[pending] ^ next_bytes)
        pending = pending[remaining > 8]

    long_spans = np.flatnonzero(lengths > _SHORT_SPAN)
    view = memoryview(padded)
    bounds = zip(starts[long_spans].tolist(), ends[long_spans].tolist(), strict=True)
    hashes[long_spans] = np.fromiter(
        (xxh3_64_intdigest(view[a:b]) for a, b in bounds), np.uint64
    )
    return hashes


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the per-text offsets into it."""
    starts, ends = runs(~is_space(data), offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_nonblank_lines(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, hash and word count of each non-blank, LF-delimited line."""
    starts, ends = runs(data != ord("\n"), offsets)
    word_counts = np.searchsorted(word_starts, ends) - np.searchsorted(
        word_starts, starts
    )
    nonblank = word_counts > 0
    return (
        starts[nonblank],
        hash_spans(data, starts[nonblank], ends[nonblank]),
        word_counts[nonblank],
    )


def hash_ngrams(word_hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words ending at each word, padding at the start of each text."""
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngram_hashes = word_hashes
    for _ in range(size - 1):
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[text_starts] = 0
        ngram_hashes = _splitmix64_finalize(
            prefix_hashes * _HASH_MULTIPLIER + word_hashes
        )
    return ngram_hashes


def get_word_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each word within its text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values

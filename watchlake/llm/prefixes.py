"""Adaptive prefix filtering for shingle sets (Wang, Li and Feng, SIGMOD 2012).

Shingles are sorted by ascending document frequency. Two sets that share t shingles have k of them
among their first n - t + k. A longer prefix produces more postings, but requires more matches and
so leaves fewer candidates to verify. Each set uses the k with the lowest estimated cost, and a
candidate pair needs at least as many prefix matches as the smaller of its two k values.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from watchlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    offsets_to_row_indices,
    row_sums,
    expand_spans,
    unpack_binary,
)
from watchlake.llm.gram_counts import Block
from watchlake.llm.links import Pairs
from watchlake.llm.words import hash_ngrams, get_word_positions

SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, typicality double, shingles binary, "
    "prefix array<bigint>, indexed bigint, matches bigint"
)

MAX_MATCHES = 8

# The cost of verifying one shingle of a candidate, relative to joining one posting.
_VERIFY_COST = 1 / 64
_COLUMNS_PER_BATCH = 4096


def build_shingle_sets(
    block: Block, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, per-document indices into them, and offsets."""
    lengths = np.diff(block.offsets)
    is_complete = get_word_positions(block.offsets) >= np.repeat(
        np.minimum(lengths, size) - 1, lengths
    )
    hashes = hash_ngrams(block.words, block.offsets, size)[is_complete]
    shingles, codes = np.unique(hashes, return_inverse=True)
    pairs = np.sort(offsets_to_row_indices(block.offsets)[is_complete] << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (
        shingles,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs >> 32, np.arange(len(lengths) + 1)),
    )


def build_prefixed_sets(
    block: Block, doc_freqs: np.ndarray, size: int, threshold: Fraction
) -> pa.Table:
    """Build a block's ``SETS_SCHEMA`` table, given the document frequency of each shingle.

    Shingles unique to one document are dropped because they can't match. A set with too many of
    them can't meet the threshold with any other set, so its shingles and prefix are left empty. The
    smaller set of a pair needs only the first ``indexed`` shingles of its prefix.
    """
    distinct, codes, offsets = build_shingle_sets(block, size)
    hashes = distinct[codes]
    doc_freqs = doc_freqs[codes].astype(np.int64)
    doc_indices = offsets_to_row_indices(offsets)
    sizes = np.diff(offsets)
    shared_counts = row_sums(doc_freqs > 1, offsets)
    min_overlap = _ceil_fraction(sizes, threshold)
    shared_counts *= shared_counts >= min_overlap

    shared_indices = np.flatnonzero((doc_freqs > 1) & (shared_counts > 0)[doc_indices])
    shared_indices = shared_indices[
        np.lexsort((doc_freqs[shared_indices], doc_indices[shared_indices]))
    ]
    shared_offsets = lengths_to_offsets(shared_counts)
    slack = np.maximum(shared_counts - min_overlap, 0)
    match_counts = choose_match_counts(
        doc_freqs[shared_indices] - 1, shared_offsets, slack, sizes
    )
    prefix_lengths = np.minimum(slack + match_counts, shared_counts)
    prefixes = hashes[shared_indices[expand_spans(shared_offsets[:-1], prefix_lengths)]]
    columns = {
        "doc_id": block.doc_ids,
        "n_shingles": sizes,
        "digest": [
            xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)
        ],
        "typicality": np.bincount(doc_indices, np.log(doc_freqs), len(sizes))
        / np.maximum(sizes, 1),
        "shingles": pack_binary(hashes[shared_indices], shared_offsets),
        "prefix": to_list_array(
            prefixes.view(np.int64), lengths_to_offsets(prefix_lengths)
        ),
        "indexed": shared_counts
        - _ceil_fraction(sizes, 2 * threshold / (1 + threshold))
        + match_counts,
        "matches": match_counts,
    }
    return pa.table(columns)


def choose_match_counts(
    other_doc_counts: np.ndarray,
    offsets: np.ndarray,
    slack: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Choose each set's match count k to minimise the cost of a prefix of length ``slack`` + k.

    ``other_doc_counts`` is the number of other documents containing each shingle. Its sum over a
    prefix is the number of postings joined. These yield at most postings / k candidates, each of
    which must be verified against the full set.
    """
    k_values = np.arange(1, MAX_MATCHES + 1)
    starts = offsets[:-1, None]
    ends = offsets[1:, None]
    prefix_ends = starts + slack[:, None] + k_values
    cumulative_counts = lengths_to_offsets(other_doc_counts)
    postings = (
        cumulative_counts[np.minimum(prefix_ends, ends)] - cumulative_counts[starts]
    )
    costs = postings * (1 + _VERIFY_COST * sizes[:, None] / k_values)
    return k_values[np.argmin(np.where(prefix_ends <= ends, costs, np.inf), axis=1)]


def linked_pairs(
    sets: pa.Table, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> Iterator[Pairs]:
    """Yield the (``left``, ``right``) pairs that pass the prefix filter and Jaccard threshold."""
    hashes, offsets = unpack_binary(sets["shingles"], np.uint64)
    sizes, match_counts, prefix_lengths = (
        sets[c].to_numpy() for c in ("n_shingles", "matches", "length")
    )

    def count_overlaps(a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sides = [
            (hashes[expand_spans(offsets[rows], lengths[rows])], lengths[rows])
            for rows in (a, b)
        ]
        return _compute_intersection_sizes(*sides)

    candidates = count_overlaps(left, right, prefix_lengths) >= np.minimum.outer(
        match_counts[left], match_counts[right]
    )
    candidates &= left[:, None] != right
    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left = left[rows]
    right = right[columns]
    candidates = candidates[np.ix_(rows, columns)]

    overlaps = count_overlaps(left, right, np.diff(offsets))
    a, b = np.nonzero(
        candidates
        & _meets_jaccard_threshold(
            overlaps, sizes[left, None] + sizes[right], threshold
        )
    )
    yield left[a], right[b]


def is_linked(a: dict, b: dict, threshold: Fraction) -> bool:
    """Return whether a single pair of sets passes the checks in ``linked_pairs``."""
    shingles_a, shingles_b = (
        np.frombuffer(row["shingles"], np.uint64) for row in (a, b)
    )
    prefix_matches = np.intersect1d(
        shingles_a[: a["length"]], shingles_b[: b["length"]], assume_unique=True
    )
    if len(prefix_matches) < min(a["matches"], b["matches"]):
        return False
    overlap = len(np.intersect1d(shingles_a, shingles_b, assume_unique=True))
    return _meets_jaccard_threshold(
        overlap, a["n_shingles"] + b["n_shingles"], threshold
    )


def _meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _compute_intersection_sizes(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes for two lists of sets by multiplying 0/1 matrices."""
    (left, left_sizes), (right, right_sizes) = sides
    distinct, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    codes = np.split(codes, [len(left)])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(distinct)) for side in codes)
    )
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    num_columns = int(is_shared.sum())
    entries = [
        (
            len(sizes),
            offsets_to_row_indices(lengths_to_offsets(sizes)),
            code_to_column[side],
        )
        for side, sizes in zip(codes, (left_sizes, right_sizes), strict=True)
    ]

    counts = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    for start in range(0, num_columns, _COLUMNS_PER_BATCH):
        stop = min(start + _COLUMNS_PER_BATCH, num_columns)
        matrices = []
        for num_rows, rows, columns in entries:
            in_batch = (columns >= start) & (columns < stop)
            matrices.append(np.zeros((num_rows, stop - start), np.float32))
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts

"""Exact corpus-wide n-gram counts, joined back to the documents that contain the n-grams.

Documents are stored in blocks of hashed words. Each block pre-aggregates its n-gram counts and
shuffles them to hash-range partitions, identified by the ``owner`` column. Each partition sums the
counts and returns the totals in request order. An n-gram is shuffled once per block regardless of
its frequency. Blocks and partitions have bounded sizes, and only their number grows with the
corpus. Nothing is broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from watchlake.llm.tasks import (
    add_library_to_worker_path,
    rebatch_by_bytes,
    checkpoint_to_parquet,
)
from watchlake.llm.words import lowercase_ascii, hash_words

BLOCK_WORDS = 1 << 20

_BLOCKS_SCHEMA = "fold int, n_words bigint, doc_ids array<bigint>, offsets binary, words binary, codes binary"
_REQUESTS_SCHEMA = (
    "block bigint, owner bigint, apart boolean, keys binary, counts binary"
)
_RESPONSES_SCHEMA = (
    "block bigint, owner bigint, totals binary, others binary, n_keys bigint"
)


@dataclass(frozen=True)
class Block:
    """Complete documents from one fold, stored as hashes of their ASCII-lowercased words."""

    fold: int
    doc_ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_row(cls, row: pa.RecordBatch | pa.Table) -> Block:
        byte_planes = unpack_binary(row["codes"])[0].reshape(4, -1)
        codes = np.ascontiguousarray(byte_planes.T).view(np.int32).ravel()
        words = unpack_binary(row["words"], np.uint64)[0][codes]
        offsets = unpack_binary(row["offsets"], np.int64)[0]
        return cls(row["fold"][0].as_py(), row["doc_ids"][0].values, words, offsets)

    @classmethod
    def joined(cls, blocks: list[Block]) -> Block:
        return cls(
            blocks[0].fold,
            pa.concat_arrays([block.doc_ids for block in blocks]),
            np.concatenate([block.words for block in blocks]),
            lengths_to_offsets(
                np.concatenate([np.diff(block.offsets) for block in blocks])
            ),
        )

    def to_row(self) -> pa.RecordBatch:
        encoded = pa.array(self.words).dictionary_encode()
        # Split the codes into byte planes, since the high-order bytes compress well.
        byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
        columns = {
            "fold": pa.array([self.fold], pa.int32()),
            "n_words": [len(self.words)],
            "doc_ids": pa.ListArray.from_arrays([0, len(self.doc_ids)], self.doc_ids),
            "offsets": [self.offsets.tobytes()],
            "words": [encoded.dictionary.to_numpy().tobytes()],
            "codes": [byte_planes.tobytes()],
        }
        return pa.record_batch(columns)


class BlockedCorpus:
    """Documents with ``doc_id``, ``text`` and an integer ``fold``, stored as blocks."""

    def __init__(self, documents: DataFrame, block_words: int = BLOCK_WORDS) -> None:
        add_library_to_worker_path(documents.sparkSession)
        blocks = documents.mapInArrow(
            lambda batches: _blocks(batches, block_words), _BLOCKS_SCHEMA
        )
        self._blocks = checkpoint_to_parquet(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        fold_sizes = self._blocks.groupBy("fold").agg(
            F.sum(F.col("n_words") + F.size("doc_ids"))
        )
        self.tokens_by_fold: dict[int, int] = dict(fold_sizes.collect())
        """Token count per fold: all words plus one end token per document."""
        self._owners = sum(self.tokens_by_fold.values()) // block_words + 1

    def count(
        self,
        count_func: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        excluded_fold: int | None = None,
    ) -> DataFrame:
        """Aggregate per-block key counts into corpus-wide totals.

        ``count_func`` must return a block's sorted, distinct keys and their counts. Each reply row
        holds the ``totals`` for one block's keys in one hash-range partition. Blocks in
        ``excluded_fold`` also get ``others``, the totals excluding that fold. The sum of ``n_keys``
        is the number of keys with a positive total.
        """
        n_partitions = self._owners
        count_type = self.count_type

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                block = Block.from_row(row)
                keys, counts = count_func(block)
                partition_ids, sizes = np.unique(
                    (keys >> 32) * n_partitions >> 32, return_counts=True
                )
                columns = {
                    "block": np.full(len(partition_ids), row["block"][0].as_py()),
                    "owner": partition_ids.astype(np.int64),
                    "apart": np.full(len(partition_ids), block.fold == excluded_fold),
                    "keys": pack_binary(keys, lengths_to_offsets(sizes)),
                    "counts": pack_binary(
                        counts.astype(count_type), lengths_to_offsets(sizes)
                    ),
                }
                yield pa.record_batch(columns)

        requests = self._blocks.mapInArrow(build_requests, _REQUESTS_SCHEMA).groupBy(
            "owner"
        )
        return checkpoint_to_parquet(
            requests.applyInArrow(
                lambda group: _aggregate_count_requests(group, count_type),
                _RESPONSES_SCHEMA,
            )
        )

    def apply(
        self,
        replies: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
        fold: int | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and its sorted replies, optionally filtering by ``fold``."""

        def apply_to_block(block_row: pa.Table, block_replies: pa.Table) -> pa.Table:
            return func(Block.from_row(block_row), block_replies.sort_by("owner"))

        blocks = (
            self._blocks if fold is None else self._blocks.filter(F.col("fold") == fold)
        )
        cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(apply_to_block, schema)

    @property
    def count_type(self) -> np.dtype:
        """The dtype of the counts in replies: the smallest that holds any total without overflow."""
        return np.min_scalar_type(sum(self.tokens_by_fold.values()))


def _blocks(
    batches: Iterable[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    buffers: dict[int, list[Block]] = defaultdict(list)
    for batch in rebatch_by_bytes(batches, "text"):
        for fold in batch["fold"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["fold"], fold))
            data, offsets = unpack_binary(rows["text"])
            buffers[fold].append(
                Block(fold, rows["doc_id"], *hash_words(lowercase_ascii(data), offsets))
            )
            if (
                sum(len(part.words) + len(part.doc_ids) for part in buffers[fold])
                >= block_words
            ):
                yield Block.joined(buffers.pop(fold)).to_row()
    for parts in buffers.values():
        yield Block.joined(parts).to_row()


def _aggregate_count_requests(requests: pa.Table, count_type: np.dtype) -> pa.Table:
    keys, offsets = unpack_binary(requests["keys"], np.uint64)
    counts = unpack_binary(requests["counts"], count_type)[0]
    codes = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(codes, counts)

    request_excluded = np.asarray(requests["apart"])
    key_excluded = np.repeat(request_excluded, np.diff(offsets))
    other_fold_totals = totals - np.bincount(
        codes[key_excluded], counts[key_excluded], len(totals)
    )
    n_keys = np.zeros(len(requests), np.int64)
    n_keys[0] = np.count_nonzero(totals)
    columns = {
        "block": requests["block"],
        "owner": requests["owner"],
        "totals": pack_binary(totals.astype(count_type)[codes], offsets),
        "others": pack_binary(
            other_fold_totals[codes[key_excluded]].astype(count_type),
            lengths_to_offsets(np.diff(offsets) * request_excluded),
        ),
        "n_keys": n_keys,
    }
    return pa.table(columns)

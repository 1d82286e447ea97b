"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm is online, so documents are hash-partitioned into streams of bounded length that are
packed independently. Token ids are shuffled once, and a task holds only its open windows in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    expand_spans,
    unpack_binary,
)
from watchlake.llm.byte_pairs import BytePairEncoder
from watchlake.llm.tasks import map_batches, rebatch_by_bytes, select_id_and_text
from watchlake.llm.wordwise import BroadcastEncoder

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_CHUNKS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
)
_TOKENS_PER_BATCH = 1 << 20


class DocumentChunk(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        head = self._replace(ids=self.ids[:length])
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


class OpenWindows:
    """The partially filled windows of one stream, indexed by fill level."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[DocumentChunk]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the level where adding ``size`` tokens minimises the sum of squared window counts.

        Level 0 opens a new window. Empty and full windows are excluded from the sum. Ties go to
        the highest fill level.
        """
        levels = np.append(
            np.flatnonzero(self._counts[: self._capacity - size + 1])[::-1], 0
        )
        remove_cost = np.where(levels > 0, 1 - 2 * self._counts[levels], 0)
        add_cost = np.where(
            levels + size < self._capacity, 1 + 2 * self._counts[levels + size], 0
        )
        return int(levels[np.argmin(remove_cost + add_cost)])

    def place(self, chunk: DocumentChunk) -> list[DocumentChunk] | None:
        """Add a chunk of at most ``capacity`` tokens and return its window if it is now full."""
        level = self.best_level(len(chunk.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self._counts[level] -= 1
        window.append(chunk)
        level += len(chunk.ids)
        if level == self._capacity:
            return window
        self._windows[level].append(window)
        self._counts[level] += 1
        return None

    def close(self, max_gap: int) -> Iterator[list[DocumentChunk]]:
        """Yield the remaining windows, filling gaps above ``max_gap`` from the emptiest ones."""
        windows = [window for level in reversed(self._windows) for window in level]
        for index, window in enumerate(windows):
            gap = self._capacity - sum(len(chunk.ids) for chunk in window)
            exceeds_max_gap = gap > max_gap
            while exceeds_max_gap and gap and index < len(windows) - 1:
                chunk = windows[-1].pop()
                if len(chunk.ids) > gap:
                    chunk, remainder = chunk.cut(gap)
                    windows[-1].append(remainder)
                if not windows[-1]:
                    windows.pop()
                window.append(chunk)
                gap -= len(chunk.ids)
            yield window


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    *,
    end_id: int,
    capacity: int = 2048,
    max_gap: int = 16,
    stream_documents: int = 16_384,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each ``text`` is encoded with the ``tokenizers`` ``vocabulary`` and terminated with ``end_id``.
    A document longer than ``capacity`` fills whole sequences, and its remainder is packed like any
    other document. Otherwise, documents are split only at the end of a stream, to fill gaps above
    ``max_gap``; set it to ``capacity`` to disable this. Each stream holds about
    ``stream_documents`` documents.

    Returns one row per chunk: ``doc_id``, the chunk's ``start`` and ``length``, ``doc_tokens``,
    ``sequence_id``, the ``offset`` in the sequence, and ``ids`` as little-endian uint32 values.

    Null or empty text produces only ``end_id``. Every row is packed, even with a null or duplicate
    ``doc_id``. Other columns are ignored, and empty input produces empty output. The result is
    independent of input order and partitioning.
    """
    if capacity < 1 or max_gap < 0 or stream_documents < 1:
        raise ValueError(
            "capacity and stream_documents must be positive, and max_gap not negative"
        )
    encoder = BroadcastEncoder(documents.sparkSession, BytePairEncoder, vocabulary)
    id_type = np.promote_types(encoder.get().id_type, np.min_scalar_type(end_id))

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.get().encode(batch["text"])
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        packed = pack_binary(terminated_ids, offsets + np.arange(len(offsets)))
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    def pack_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_bytes(batches, "ids")
            for row in batch.to_pylist()
        )
        for stream_id, stream_rows in groupby(rows, itemgetter("stream")):
            docs = (
                (row["doc_id"], np.frombuffer(row["ids"], id_type))
                for row in stream_rows
            )
            sequences = enumerate(
                pack_windows(docs, capacity, max_gap), stream_id << 32
            )
            while sequence_batch := list(
                islice(sequences, _TOKENS_PER_BATCH // capacity + 1)
            ):
                yield _windows_to_record_batch(sequence_batch)

    texts = select_id_and_text(documents)
    num_streams = texts.count() // stream_documents + 1
    num_partitions = min(
        num_streams,
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        map_batches(texts, tokenize, "doc_id bigint, ids binary", balance="text")
        .withColumn("arrival", F.xxhash64("doc_id", "ids"))
        .withColumn("stream", F.pmod("arrival", F.lit(num_streams)).cast("int"))
        .repartitionById(num_partitions, "stream")
        .sortWithinPartitions("stream", "arrival", "doc_id")
        .mapInArrow(pack_streams, _CHUNKS_SCHEMA)
    )


def pack_windows(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int, max_gap: int
) -> Iterator[list[DocumentChunk]]:
    """Pack one stream of documents, yielding each window as soon as it is finished."""
    windows = OpenWindows(capacity)
    for doc_id, ids in documents:
        remainder = DocumentChunk(doc_id, len(ids), 0, ids)
        while len(remainder.ids) > capacity:
            full_chunk, remainder = remainder.cut(capacity)
            yield [full_chunk]
        # Copy the slice so that an open window doesn't keep a long document in memory.
        if full_window := windows.place(remainder._replace(ids=remainder.ids.copy())):
            yield full_window
    yield from windows.close(max_gap)


def build_padded_sequences(
    chunks: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with chunk ``offsets``, ``length`` and padded ``ids``."""

    def pad(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = unpack_binary(batch["ids"], "<u4")
        starts = np.arange(len(offsets)) * capacity
        padded = np.full(starts[-1], pad_id, np.int32)
        padded[expand_spans(starts[:-1], np.diff(offsets))] = ids
        return batch.drop_columns("ids").append_column(
            "ids", to_list_array(padded, starts)
        )

    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks["offset"].alias("offsets"),
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
    )
    schema = "sequence_id bigint, offsets array<bigint>, length bigint, ids array<int>"
    return map_batches(sequences, pad, schema, balance="ids")


def _windows_to_record_batch(
    windows: list[tuple[int, list[DocumentChunk]]],
) -> pa.RecordBatch:
    metadata_rows, ids = [], []
    for sequence_id, window in windows:
        offset = 0
        for chunk in window:
            length = len(chunk.ids)
            metadata_rows.append(
                (
                    chunk.doc_id,
                    chunk.start,
                    length,
                    chunk.doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(chunk.ids)
            offset += length
    columns = [
        pa.array(column, pa.int64()) for column in zip(*metadata_rows, strict=True)
    ]
    packed = pack_binary(
        np.concatenate(ids).astype("<u4"),
        lengths_to_offsets([len(chunk_ids) for chunk_ids in ids]),
    )
    return pa.record_batch([*columns, packed], [*_NUMERIC_COLUMNS, "ids"])

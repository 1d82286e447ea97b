"""Test that sum-of-squares bin packing matches its definition and token IDs round-trip exactly."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, rows, settings
from watchlake.llm import queries
from watchlake.llm.packing import (
    OpenWindows,
    DocumentChunk,
    pack_windows,
    pack_documents,
    build_padded_sequences,
)
from watchlake.llm.wordwise import vocabulary_path

VOCABULARY_PATH = vocabulary_path(queries.BYTE_PAIR_VOCABULARY)


def reference_token_ids(texts):
    encodings = Tokenizer.from_file(VOCABULARY_PATH).encode_batch(
        [text or "" for text in texts]
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def joined(chunks_df, key_col, offset_col):
    """Concatenate token IDs by ``key_col``, asserting that the chunks are contiguous."""
    ids_by_key = defaultdict(list)
    for key, start, length, ids in rows(
        chunks_df, key_col, offset_col, "length", "ids"
    ):
        assert (start, length * 4) == (len(ids_by_key[key]), len(ids))
        ids_by_key[key] += np.frombuffer(ids, "<u4").tolist()
    return ids_by_key


def test_each_placement_minimises_sum_of_squares():
    rng, windows, level_counts = random.Random(0), OpenWindows(20), Counter()

    def simulate_placement(level, size):
        updated_counts = level_counts + Counter([level + size]) - Counter([level])
        return Counter(
            {fill: count for fill, count in updated_counts.items() if fill < 20}
        )

    for size in (rng.randint(1, 20) for _ in range(2000)):
        candidates = sorted(
            (level for level in [0, *level_counts] if level + size <= 20), reverse=True
        )
        best = min(
            candidates,
            key=lambda level: sum(
                n * n for n in simulate_placement(level, size).values()
            ),
        )
        assert windows.best_level(size) == best
        assert bool(windows.place(DocumentChunk(0, size, 0, np.zeros(size)))) == (
            best + size == 20
        )
        level_counts = simulate_placement(best, size)


def test_splits_documents_only_to_fill_gaps_above_max_gap():
    def get_chunk_lengths(max_gap):
        windows = pack_windows([(i, np.zeros(6)) for i in range(5)], 10, max_gap)
        return [[len(chunk.ids) for chunk in window] for window in windows]

    assert get_chunk_lengths(4) == [[6]] * 5
    assert get_chunk_lengths(3) == [[6, 4], [6, 2, 2], [6, 4]]


def test_edge_case_texts_round_trip_across_multiple_streams(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        " a" * 63,
        " a" * 127,
        *(generate_text(i, i) for i in range(99)),
    ]
    df = with_conflicting_columns(make_documents_df(spark, texts))
    options = {"end_id": 1, "capacity": 64, "max_gap": 0, "stream_documents": 40}
    chunks_df = pack_documents(df, VOCABULARY_PATH, **options)
    assert list(joined(chunks_df, "doc_id", "start").values()) == reference_token_ids(
        texts
    )
    sequences = joined(chunks_df, "sequence_id", "offset")
    assert (
        max(map(len, sequences.values())) == 64
        and sum(len(s) < 64 for s in sequences.values()) <= 3
    )
    assert rows(
        build_padded_sequences(chunks_df, pad_id=7, capacity=64),
        "sequence_id",
        "length",
        "ids",
    ) == [
        (sequence_id, len(ids), ids + [7] * (64 - len(ids)))
        for sequence_id, ids in sequences.items()
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_results_equal(
            pack_documents(df.repartition(3), VOCABULARY_PATH, **options), chunks_df
        )


def test_packs_all_rows_with_null_or_duplicate_ids(spark):
    df = make_documents_df(spark, ["a b", "a b", "a", None], [5, 5, None, None])
    chunks_df = pack_documents(df, VOCABULARY_PATH, end_id=1)
    assert rows(chunks_df, "doc_id", "length") == [(None, 1), (None, 2), (5, 3), (5, 3)]


def test_manifest_covers_each_token_once_with_little_padding(spark, small_dir):
    docs = rows(queries.read_table(spark, small_dir, "documents"), "doc_id", "text")
    expected = reference_token_ids(text for _, text in docs)
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    manifest = rows(queries.packed_pieces(spark, small_dir))
    for doc_id, start, length, crc, doc_length, sequence_id, _ in manifest:
        assert (start, doc_length) == (tokens_per_doc[doc_id], len(expected[doc_id]))
        assert crc == crc32(np.array(expected[doc_id][start : start + length], "<u4"))
        tokens_per_doc[doc_id] += length
        tokens_per_sequence[sequence_id] += length
    assert list(tokens_per_doc.values()) == [len(ids) for ids in expected]
    assert max(
        tokens_per_sequence.values()
    ) == 2048 and tokens_per_sequence.total() > 0.99 * 2048 * len(tokens_per_sequence)


def test_empty_input_returns_no_rows(spark):
    chunks_df = pack_documents(make_documents_df(spark, []), VOCABULARY_PATH, end_id=1)
    assert rows(chunks_df) == rows(build_padded_sequences(chunks_df, pad_id=0)) == []

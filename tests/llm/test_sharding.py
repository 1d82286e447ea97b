"""Test stratified sharding against an in-memory reference sort."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_intact_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import get_explain_plan, rows, settings, df_from_tuples
from watchlake.llm import queries
from watchlake.llm.sharding import assign_shards, write_shards
from watchlake.operators.ordered import GROUP_ROWS_SETTING

SOURCE_ROW_COUNTS = {"hot": 601, "a": 150, "b": 150, None: 99, "rare": 3}


@pytest.fixture
def mixed(spark):
    sources = Counter(SOURCE_ROW_COUNTS).elements()
    return df_from_tuples(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, "text", "en", source) for i, source in enumerate(sources)],
    )


def assert_contiguous_and_balanced(assignments, n_shards):
    sizes = [
        sum(shard == target_shard for shard, _ in assignments)
        for target_shard in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


@pytest.mark.usefixtures("cluster_paths")
def test_order_matches_reference_sort_with_small_ranges(spark, mixed):
    ids_by_source = defaultdict(list)
    for _, doc_id, source in rows(
        mixed.selectExpr("xxhash64(7, doc_id)", "doc_id", "source")
    ):
        ids_by_source[source or ""].append(doc_id)
    ranked = [
        ((r + 0.5) / len(ids), s, i)
        for s, ids in ids_by_source.items()
        for r, i in enumerate(ids)
    ]
    result = assign_shards(mixed.repartition(3), 8, seed=7, range_rows=20).toArrow()
    ids_in_slot_order = [
        doc_id for _, _, doc_id in rows(result, "shard", "slot", "doc_id")
    ]
    assert ids_in_slot_order == [doc_id for _, _, doc_id in sorted(ranked)]
    assert_contiguous_and_balanced(rows(result, "shard", "slot"), 8)


def test_range_size_does_not_affect_assignments(mixed):
    small_ranges_df, large_ranges_df = (
        assign_shards(mixed, 8, range_rows=size) for size in (7, 4096)
    )
    assert rows(small_ranges_df) == rows(large_ranges_df)


def test_splitting_skewed_key_does_not_affect_assignments(spark):
    ids = [*range(100, 160), *[5] * 40, *[None] * 20]
    df = make_documents_df(spark, [f"text {i % 2}" for i in range(len(ids))], ids)
    unsplit_rows = rows(
        assign_shards(df, 3, range_rows=4), "shard", "slot", "doc_id", "text"
    )
    with settings(spark, {GROUP_ROWS_SETTING: "30"}):
        split_rows = rows(
            assign_shards(df, 3, range_rows=8), "shard", "slot", "doc_id", "text"
        )
    assert split_rows == unsplit_rows
    assert_contiguous_and_balanced([row[:2] for row in split_rows], 3)


def test_text_column_is_scanned_once_and_shuffled_once(spark, tiny_dir, capsys):
    queries.stratified_shards(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"ReadSchema: .*\btext:", plan)) == 1
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        sum(
            bool(re.search(r"\b(row|text|_extract_text)#", exchange))
            for exchange in exchanges
        )
        == 1
    )


def test_written_shards_preserve_source_distribution(mixed, tmp_path):
    write_shards(assign_shards(mixed, 4), str(tmp_path / "shards"))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(counts[source] - size / 4) < 2
            for source, size in SOURCE_ROW_COUNTS.items()
        )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "x" * 3_000_000]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * 6 + [1] * (len(texts) - 6))
    )
    result = assign_shards(df.selectExpr("*", "'old' AS shard"), 20)
    assert result.columns == [
        *df.columns,
        "shard",
        "slot",
    ] and has_intact_conflicting_columns(result)
    assert rows(result, "doc_id", "text") == rows(df, "doc_id", "text")
    assert_contiguous_and_balanced(rows(result, "shard", "slot"), 20)


def test_manifest_matches_input_documents(spark, tiny_dir):
    docs = rows(queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text")
    result = queries.stratified_shards(spark, tiny_dir)
    assert rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (i, len(text.encode()) + 1, crc32(text.encode()), "rows", None)
        for i, text in docs
    ]
    assert_contiguous_and_balanced(rows(result, "shard", "slot"), 8)
    assert not re.search("Python|Pandas|InArrow", get_explain_plan(result))


def test_empty_input_returns_no_rows(spark):
    assert rows(assign_shards(make_documents_df(spark, []), 8)) == []

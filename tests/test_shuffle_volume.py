"""Test that video history jobs sort, shuffle and checkpoint only the required rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    at,
    make_channel_record,
    append_input_file,
    rows,
    settings,
    df_from_tuples,
    make_video_record,
)
from watchlake.operators import keyed
from watchlake.operators.sieve import without_repeats
from watchlake.sources.lake import Lake
from watchlake.sources.schemas import TIMESTAMP, LONG, columns
from watchlake.sources.table import SNAPSHOT_DAY_PARTITIONING, PartitionedTable

VIDEOS, DAYS = 20, 10

# The first and last reading of each video, plus the three duplicates.
RELEVANT_ROW_COUNT = 2 * VIDEOS + 3


def write_video_history(input_dir) -> str:
    """Write daily video readings with a replay, a cross-client duplicate and a late correction."""
    records = [
        make_video_record(
            day * 100 + i, "c", "ch", f"v{i}", day, view_count=str(day * i)
        )
        for day in range(1, DAYS + 1)
        for i in range(VIDEOS)
    ]
    records += [records[0], make_video_record(5_000, "rival", "ch", "v1", 5)]
    records += [
        make_video_record(5_001, "c", "ch", "v2", 1, view_count="7", landed_at=at(DAYS))
    ]
    append_input_file(
        input_dir,
        "bronze_channels",
        [make_channel_record(1, "c", "ch", DAYS, 5, is_owner=True)],
    )
    append_input_file(
        input_dir, "dashboard_selections", [{"selection_id": 1, "client_name": "c"}]
    )
    for table_name in ("pending_runs", "api_responses", "run_log", "api_calls"):
        append_input_file(input_dir, table_name, [])
    return append_input_file(input_dir, "bronze_videos", records)


def spy_on_video_row_counts(spark, monkeypatch) -> list[int]:
    """Return a list that collects video row counts per window, join, rebalance and checkpoint."""
    row_counts = []
    dataframe_cls = type(spark.range(0))

    def install_spy(target, name, predicate=lambda *_: True):
        original_func = getattr(target, name)

        def wrapper(df, *args):
            if "video_id" in df.columns and predicate(*args):
                row_counts.append(df.count())
            return original_func(df, *args)

        monkeypatch.setattr(target, name, wrapper)

    install_spy(keyed, "top_per_key")
    install_spy(keyed, "join_null_safe", lambda _, keys, how: "video_id" in keys)
    install_spy(dataframe_cls, "hint")
    install_spy(dataframe_cls, "checkpoint")
    return row_counts


@pytest.mark.parametrize("limit", ["-1", "64", "1000000"])
def test_deduplication_is_exact_for_any_broadcast_limit(spark, limit):
    records = [(i % 90 or None, i) for i in range(100)] + [(5, 95)]
    df = df_from_tuples(spark, "key long, version long", records)
    order_by = [F.desc("version")]
    with settings(spark, {keyed.BROADCAST_SETTING: limit}):
        deduplicated_df = without_repeats(df, ["key"], order_by)
    assert_results_equal(deduplicated_df, keyed.first_per_key(df, ["key"], order_by))


def test_lake_sets_max_partition_bytes_unless_already_configured(spark, tmp_path):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    key = "spark.sql.files.maxPartitionBytes"
    default_session.conf.unset(key)
    tuned_session.conf.set(key, "1g")
    for session in (default_session, tuned_session):
        Lake(session, str(tmp_path))
    assert (default_session.conf.get(key), tuned_session.conf.get(key)) == ("16m", "1g")


@pytest.mark.parametrize("limit", ["64", "1000000"])
def test_large_table_upsert_is_exact_and_idempotent_for_any_broadcast_limit(
    spark, tmp_path, limit
):
    schema = columns(key=LONG, ingested_at=TIMESTAMP, version=LONG)
    keys = ["key", "ingested_at"]
    path = str(tmp_path / "t")
    table = PartitionedTable(
        spark, path, schema, SNAPSHOT_DAY_PARTITIONING, keys, ["version"], is_bulky=True
    )
    unchanged = [(i, at(1), 5) for i in range(30)]
    superseded, updates = (
        [(None, at(1), version), (1, None, version)] for version in (5, 6)
    )
    inserts = [(i, at(day), 1) for i in range(30, 60) for day in (1, 2)]
    with settings(spark, {keyed.BROADCAST_SETTING: limit}):
        table.upsert(df_from_tuples(spark, schema, unchanged + superseded))
        for _ in range(2):
            table.upsert(
                df_from_tuples(
                    spark, schema, [*updates, *inserts, inserts[0], (0, at(1), 4)]
                )
            )
            assert rows(table.read()) == rows(
                df_from_tuples(spark, schema, unchanged + updates + inserts)
            )

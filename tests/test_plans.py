"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    at,
    make_channel_record,
    append_input_file,
    df_from_records,
    get_explain_plan,
    rows,
    settings,
    df_from_tuples,
)
from watchlake.operators.pagerank import build_score_pools
from watchlake.plans.gold import queries as gold
from watchlake.plans.gold.star import StarSchema
from watchlake.plans.silver.cleaning import clean_channels, clean_videos
from watchlake.plans.silver.history import (
    filter_to_snapshot,
    filter_snapshot_rows,
    get_max_timestamp,
)
from watchlake.plans.silver.queries import silver_channels
from watchlake.plans.telemetry.queries import run_history
from watchlake.plans.trends import rivalry
from watchlake.plans.trends.queries import owner_overtakes
from watchlake.sources.inputs import read_channels, read_videos
from watchlake.sources.schemas import BRONZE_CHANNELS

# The JVM does not JIT-compile methods above this bytecode size; exceeding it halves scan speed.
JIT_METHOD_LIMIT = 8_000


def test_cleaning_codegen_stays_below_jit_limit(spark, tiny_dir):
    channels_df = read_channels(spark, tiny_dir)
    videos_df = read_videos(spark, tiny_dir)
    for cleaned_df in (clean_channels(channels_df), clean_videos(videos_df)):
        (method_size,) = re.findall(
            r"maxMethodCodeSize:(\d+)", get_explain_plan(cleaned_df, "codegen")
        )
        assert int(method_size) < JIT_METHOD_LIMIT


def test_snapshot_filter_parses_timestamp_once(spark, tiny_dir):
    assert (
        get_explain_plan(filter_snapshot_rows(read_videos(spark, tiny_dir))).count(
            "as timestamp"
        )
        == 1
    )


def test_snapshot_mart_prunes_columns_and_pushes_down_snapshot_filter(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan_lines = get_explain_plan(
            gold.mart_channel_snapshot(spark, tiny_dir)
        ).splitlines()
    (scan,) = [line for line in plan_lines if "FileScan" in line]
    assert "StringContains(ingested_at,2026-03-" in scan and "video_title" not in scan


def test_stored_snapshot_read_prunes_to_one_partition(spark, lake, tiny_dir):
    latest_timestamp = get_max_timestamp(silver_channels(spark, tiny_dir, lake.root))
    plan = get_explain_plan(
        filter_to_snapshot(lake.silver_channels.scan(), latest_timestamp)
    )
    assert re.search(r"PartitionFilters: \[.*ingested_date#\d+ = 2026-03-\d\d", plan)


def test_run_history_avoids_global_sort(spark, tiny_dir):
    assert "TakeOrderedAndProject(limit=20" in get_explain_plan(
        run_history(spark, tiny_dir)
    )


@pytest.mark.usefixtures("cluster_paths")
def test_video_history_is_shuffled_at_most_twice_and_never_by_channel_alone(
    spark, tiny_dir
):
    plan = get_explain_plan(gold.fact_video_stats(spark, tiny_dir))
    exchanges = re.findall("Exchange .*", plan[: plan.index("FileScan")])
    assert plan.count("FileScan") == 1 and len(exchanges) <= 2
    assert all(
        "video_id" in exchange or "client_name" in exchange for exchange in exchanges
    )


def test_recent_readings_include_only_snapshots_needed_for_ranking(spark):
    days_by_channel = {"steady": (1, 2, 3, 4, 5), "back": (1, 2, 5), "gone": (1, 2, 3)}
    records = [
        make_channel_record(day, "c", name, day, 1)
        for name in days_by_channel
        for day in days_by_channel[name]
    ]
    readings_df = StarSchema(
        df_from_records(spark, BRONZE_CHANNELS, *records)
    ).recent_readings
    assert [timestamp.day for (timestamp,) in rows(readings_df, "ingested_at")] == [
        2,
        2,
        2,
        4,
        5,
        5,
    ]


def test_overtake_candidates_for_large_client_include_only_rank_swaps(
    spark, tmp_path, monkeypatch
):
    # Channels grow at the same rate, so their ranges overlap. Two swap ranks during staggered gaps.
    records = [
        make_channel_record(
            day * 10_000 + i,
            "c",
            f"ch{i}",
            day,
            day * 5_000 + 2 * i,
            is_owner=i % 2 == 0,
        )
        for i in range(2, 2_000)
        for day in (1, 2, 3, 4)
    ]
    records += [
        make_channel_record(1, "c", "own", day, n, is_owner=True)
        for day, n in {1: 1, 2: 1, 4: 4}.items()
    ]
    records += [
        make_channel_record(2, "c", "rival", day, n)
        for day, n in {1: 2, 3: 3, 4: 3}.items()
    ]
    candidate_dfs = []
    original_func = rivalry.overtake_candidates

    def capture_candidates(tracks):
        candidate_dfs.append(original_func(tracks))
        return candidate_dfs[0]

    monkeypatch.setattr(rivalry, "overtake_candidates", capture_candidates)
    events_df = owner_overtakes(
        spark, append_input_file(tmp_path, "bronze_channels", records)
    )
    assert rows(events_df) == [(1, "own", "rival", at(4), at(1), "overtook", 1)]
    assert rows(candidate_dfs[0]) == [("own", "rival")]


def test_owners_of_same_large_lists_share_score_pools(spark):
    owners = [(name, f"owner{i}", True) for name in "ab" for i in range(300)]
    members = [(name, f"{name}{i}", False) for name in "ab" for i in range(300)]
    sources_df, pool_targets_df = build_score_pools(
        df_from_tuples(
            spark, "list string, node string, owns boolean", owners + members
        )
    )
    assert rows(sources_df.select("out_degree").distinct()) == [(899,)]
    assert pool_targets_df.count() <= 2 * len(owners + members)

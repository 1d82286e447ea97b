"""Test building and refreshing the silver and gold layers from handcrafted histories."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_results_equal,
    at,
    make_channel_record,
    append_input_file,
    df_from_records,
    rows,
    make_video_record,
)
from watchlake.plans.gold.folder import GoldFolder, check_gold
from watchlake.plans.gold.queries import gold_build
from watchlake.plans.gold.star import StarSchema
from watchlake.plans.silver.cleaning import clean_channels, clean_videos
from watchlake.sources.schemas import BRONZE_CHANNELS, BRONZE_VIDEOS, GOLD


def make_star_schema(spark, channels, videos=()) -> StarSchema:
    return StarSchema(
        df_from_records(spark, BRONZE_CHANNELS, *channels),
        df_from_records(spark, BRONZE_VIDEOS, *videos),
    )


def test_cleaning_is_idempotent(spark):
    raw_channels = [
        make_channel_record(1, "c", "a", 1, " 7 ", channel_country=code)
        for code in (None, "br", "")
    ]
    cleaned_df = clean_channels(df_from_records(spark, BRONZE_CHANNELS, *raw_channels))
    assert rows(cleaned_df, "channel_country", "subscriber_count") == [
        ("", 7),
        ("BR", 7),
        ("UNKNOWN", 7),
    ]
    assert_results_equal(clean_channels(cleaned_df), cleaned_df)
    raw_video = make_video_record(
        1, "c", "a", "v", 1, video_duration="PT1M", video_title="\tx\xa0"
    )
    cleaned_df = clean_videos(df_from_records(spark, BRONZE_VIDEOS, raw_video))
    assert rows(clean_videos(cleaned_df), "video_title", "video_duration_seconds") == [
        ("x", 60)
    ]


def test_rank_breaks_ties_by_load_order_and_skips_null_counts(spark):
    subscriber_counts = zip("abcde", [5, None, 7, 7, 3], strict=True)
    star = make_star_schema(
        spark,
        [
            make_channel_record(i, "c", channel_id, 1, n)
            for i, (channel_id, n) in enumerate(subscriber_counts)
        ],
    )
    assert [r for _, r in rows(star.fact_channel_stats, "channel_id", "rank")] == [
        3,
        None,
        1,
        2,
        4,
    ]


def test_history_is_assigned_to_latest_client_and_keeps_first_title(spark):
    star = make_star_schema(
        spark,
        [
            make_channel_record(
                9, "old name", "a", 1, 10, channel_title=None, channel_handle="@first"
            ),
            make_channel_record(2, "other", "a", 3, 11, channel_title="lost"),
            make_channel_record(
                3, "Renamed", "a", 3, 14, channel_title="later", is_owner=True
            ),
            make_channel_record(4, "left", "b", 1, 1),
            make_channel_record(5, "undated", "a", 4, 99, ingested_at="unknown"),
        ],
    )
    assert rows(star.dim_client) == [(1, "Renamed", "@first"), (2, "left", None)]
    growth = rows(
        star.mart_channel_growth, "client_id", "ingested_at", "delta_subscribers"
    )
    assert growth == [(1, at(1), None), (1, at(3), 4), (2, at(1), None)]
    assert rows(star.mart_channel_snapshot, "channel_id", "channel_title") == [
        ("a", None)
    ]


def test_engagement_rate_and_videos_per_week(spark):
    max_long = str(2**63 - 1)
    videos = [
        make_video_record(1, "c", "unseen", "u", 1, view_count="0", like_count="3"),
        make_video_record(
            2,
            "c",
            "weekly",
            "w1",
            1,
            view_count="10",
            video_published_at="2026-01-01T23:00Z",
        ),
        make_video_record(
            3,
            "c",
            "weekly",
            "w2",
            1,
            comment_count="9",
            video_published_at="2026-01-16T22:00Z",
        ),
        make_video_record(
            4,
            "d",
            "weekly",
            "w2",
            1,
            comment_count="2",
            video_published_at="2026-01-16T22:00Z",
        ),
        make_video_record(
            5, "c", "absurd", "a1", 1, view_count=max_long, like_count=max_long
        ),
        make_video_record(
            6,
            "c",
            "absurd",
            "a2",
            1,
            view_count=max_long,
            ingested_at="2026-02-28T21:00-03:00",
        ),
    ]
    channel_ids = ["absurd", "silent", "unseen", "weekly"]
    star = make_star_schema(
        spark,
        [
            make_channel_record(i, "c", channel_id, 1, 1)
            for i, channel_id in enumerate(channel_ids)
        ],
        videos,
    )
    assert rows(
        star.mart_channel_snapshot, "channel_id", "engagement_rate", "videos_per_week"
    ) == [
        ("absurd", 0.5, 2.0),
        ("silent", None, None),
        ("unseen", 0.0, 1.0),
        ("weekly", 0.2, 1.0),
    ]


@pytest.fixture
def gold_without_videos(spark, lake, tmp_path):
    append_input_file(tmp_path, "bronze_videos", [])
    input_dir = append_input_file(
        tmp_path, "bronze_channels", [make_channel_record(1, "c", "a", 1, 1)]
    )
    return gold_build(spark, input_dir, lake.root)


def test_gold_without_videos_writes_empty_video_tables_with_schema(
    spark, lake, gold_without_videos
):
    row_counts = dict(rows(gold_without_videos, "table_name", "row_count"))
    assert row_counts == {name: int("video" not in name) for name in GOLD}
    for name in ("dim_video", "fact_video_stats"):
        written_df = spark.read.parquet(*lake.gold[name].paths)
        assert written_df.select(*GOLD[name].names).schema == GOLD[name]


@pytest.mark.usefixtures("gold_without_videos")
def test_check_gold_status_reflects_directory_contents(spark, lake, tmp_path):
    gold_dir = str(tmp_path / "copy")

    def copy_and_check(*table_names: str, limit: int = 9) -> tuple:
        for name in table_names:
            legacy_df = lake.gold[name].read().drop("channel_country").limit(limit)
            legacy_df.write.mode("append").parquet(f"{gold_dir}/{name}")
        return rows(check_gold(spark, gold_dir))[0]

    assert copy_and_check() == ("no_folder", None, None, None)
    result = copy_and_check("mart_channel_snapshot", "fact_channel_stats", limit=0)
    assert result == (
        "missing_tables",
        "dim_channel, dim_client, mart_channel_growth",
        None,
        None,
    )
    assert copy_and_check(*result[1].split(", "))[0] == "empty_snapshot"
    assert copy_and_check("mart_channel_snapshot") == ("ok", None, 1, 0)
    gold = GoldFolder(spark, gold_dir)
    assert rows(gold.dim_channel, "channel_id", "channel_country") == [("a", None)]
    assert rows(gold.current_growth, "movement") == [("novo",)]

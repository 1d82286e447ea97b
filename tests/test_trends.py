"""Test trend queries on hand-written histories with gaps, ties and hidden (null) counts."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import (
    at,
    make_channel_record,
    append_input_file,
    rows,
    make_video_record,
)
from watchlake.plans.trends import queries


def history(input_dir, **counts_by_channel: dict) -> str:
    """Write daily subscriber counts for one client's channels, marking ``own`` as client-owned."""
    records = [
        make_channel_record(
            day * 100 + i, "c", name, day, count, is_owner=name == "own"
        )
        for i, (name, counts_by_day) in enumerate(counts_by_channel.items())
        for day, count in counts_by_day.items()
    ]
    return append_input_file(input_dir, "bronze_channels", records)


def test_top_five_streak_ends_on_null_count_but_not_on_missing_snapshot(
    spark, tmp_path
):
    input_dir = history(tmp_path, a={1: 5, 3: 5, 4: None, 5: 5}, b={2: 9, 3: 9})
    assert [row[1:] for row in rows(queries.top_five_spells(spark, input_dir))] == [
        ("a", at(1), at(3), at(4), 2, 1),
        ("a", at(5), at(5), None, 1, 1),
        ("b", at(2), at(3), None, 2, 1),
    ]
    assert rows(queries.snapshot_gaps(spark, input_dir)) == [
        ("a", at(2), at(2), 1, at(1), at(3)),
        ("b", at(4), at(5), 2, at(3), None),
    ]


def test_overtakes_use_previous_shared_snapshot_and_apply_tiebreaker(spark, tmp_path):
    input_dir = history(
        tmp_path,
        own={1: 5, 2: 99, 3: None, 4: 8, 5: 8},
        rival={1: 8, 3: 1, 4: 8, 5: 9},
        giant=dict.fromkeys(range(1, 6), 10**9),
    )
    assert [row[2:] for row in rows(queries.owner_overtakes(spark, input_dir))] == [
        ("rival", at(4), at(1), "overtook", 0),
        ("rival", at(5), at(4), "overtaken", -1),
    ]


def test_daily_growth_is_averaged_over_missing_days(spark, tmp_path):
    growth_df = queries.daily_channel_growth(
        spark, history(tmp_path, a={1: 0, 2: 100, 6: 140})
    )
    assert rows(growth_df, "days_apart", "delta_subscribers", "daily_growth_rate") == [
        (None, None, None),
        (1, 100, None),
        (4, 40, 0.1),
    ]


def test_forecasts_are_exact_for_large_counts_and_clamped_at_zero(spark, tmp_path):
    input_dir = history(
        tmp_path,
        falling={1: 20, 2: None, 3: 10},
        flat=dict.fromkeys((1, 2, 7), 123_456_789),
        huge={1: 2**60, 2: 2**60 + 1},
        single={1: 4},
    )
    forecasts_df = queries.subscriber_forecast(spark, input_dir)
    assert rows(
        forecasts_df, "channel_id", "subscribers_per_day", "forecast_subscribers"
    ) == [
        ("falling", -5.0, 0.0),
        ("flat", 0.0, 123_456_789.0),
        ("huge", 1.0, 2.0**60),
    ]


def test_trending_requires_baseline_at_least_one_day_old(spark, tmp_path):
    history(tmp_path, a={1: 1})
    videos = [
        make_video_record(1, "c", "a", "steady", 1, view_count="0"),
        make_video_record(2, "c", "a", "steady", 2, view_count="52"),
        make_video_record(3, "c", "a", "steady", 3, view_count="100"),
        make_video_record(
            4,
            "c",
            "a",
            "young",
            2,
            view_count="1",
            ingested_at="2026-03-02T00:00:00.000001Z",
        ),
        make_video_record(5, "c", "a", "young", 3, view_count="999"),
    ]
    trending_df = queries.trending_videos(
        spark, append_input_file(tmp_path, "bronze_videos", videos)
    )
    assert rows(trending_df, "video_id", "baseline_at", "views_per_hour") == [
        ("steady", at(2), 2.0)
    ]


def test_monetization_requires_both_eligibility_thresholds(spark, tmp_path):
    # (day 1 subscribers, day 2 subscribers, views gained). One view a day is 146 watch hours a year.
    cases = {
        "earning": (5_000, 5_000, 1_000),
        "few subscribers": (890, 900, 900),
        "few views": (1_450, 1_460, 20),
        "shrinking": (900, 890, 1_000),
        "hidden": (None, 900, 1_000),
        "reporting": (5_000, 5_000, 1_000),
        "too slow": (1_459, 1_460, 1),
    }
    channels = []
    for name, (previous_subscribers, current_subscribers, views) in cases.items():
        channels.append(
            make_channel_record(
                len(channels), "c", name, 1, previous_subscribers, view_count="0"
            )
        )
        channels.append(
            make_channel_record(
                len(channels), "c", name, 2, current_subscribers, view_count=str(views)
            )
        )
    append_input_file(tmp_path, "bronze_channels", channels)
    video_fields = {"video_duration": "PT1H", "view_count": "1"}
    videos = [
        make_video_record(i, "c", name, name, 2, **video_fields)
        for i, name in enumerate(cases)
    ]
    weekly_report = {
        "channel_id": "reporting",
        "week_end": at(2),
        "views": 10,
        "watch_minutes": 50,
    }
    reports = [
        weekly_report | {"report_id": cents, "revenue_cents": cents} for cents in (1, 5)
    ]
    append_input_file(tmp_path, "channel_earnings", reports)
    projection_df = queries.monetization_projection(
        spark, append_input_file(tmp_path, "bronze_videos", videos)
    )
    assert rows(
        projection_df, "channel_id", "status", "eligible_at", "monthly_revenue_cents"
    ) == [
        ("earning", "eligible", at(2), pytest.approx(6_000)),
        ("few subscribers", "projected", at(12), pytest.approx(6_000)),
        (
            "few views",
            "projected",
            at(25).replace(month=4),
            pytest.approx(4_000 / 146 * 6),
        ),
        ("hidden", "unknown", None, None),
        ("reporting", "eligible", at(2), pytest.approx(15_000)),
        ("shrinking", "not_on_track", None, None),
        (
            "too slow",
            "not_on_track",
            at(2) + timedelta(38_540),
            pytest.approx(4_000 / 146 * 6),
        ),
    ]

"""Compare queries with hand-computed results for ties, nulls, duplicates and boundary values."""

from __future__ import annotations

from datetime import date

from tests.support import (
    at,
    make_channel_record,
    append_input_file,
    rows,
    make_video_record,
)
from watchlake.catalog import QUERIES


def result(spark, input_dir, name: str, **tables) -> list[tuple]:
    for table_name, records in tables.items():
        append_input_file(input_dir, table_name, records)
    return rows(QUERIES[name](spark, str(input_dir)))


def make_call_record(
    run_id: str, resource: str, status: str = "success", **overrides
) -> dict:
    defaults = {"endpoint": "e", "called_at": "2026-03-01T05:00Z", "duration_ms": 1.0}
    return (
        defaults
        | {"run_id": run_id, "resource": resource, "status": status}
        | overrides
    )


def test_daily_quota(spark, tmp_path):
    calls = [
        *[make_call_record("r", "a", http_status=403, duration_ms=5.0)] * 2,
        make_call_record(
            "r", "A", "error", http_status=403, called_at="2026-03-01T07:00Z"
        ),
        make_call_record(
            "r",
            "a",
            "error",
            http_status=403,
            called_at="2026-03-02T01:00+03:00",
            endpoint="f",
        ),
        make_call_record("r", "a", "error", endpoint="f"),
        make_call_record("r", "a", called_at="2026-03-01T21:00-03:00"),
        make_call_record("r", "a", "error", called_at="unknown"),
    ]
    assert result(spark, tmp_path, "api_quota_daily", api_calls=calls) == [
        (date(2026, 3, 1), None, 4, 3, 2, 2, at(1, 7), 2.0),
        (date(2026, 3, 1), "e", 2, 1, 1, 2, at(1, 7), 3.0),
        (date(2026, 3, 1), "f", 2, 2, 1, 1, at(1, 22), 1.0),
        (date(2026, 3, 2), None, 1, 0, 0, 1, None, 1.0),
        (date(2026, 3, 2), "e", 1, 0, 0, 1, None, 1.0),
    ]


def test_failure_streaks(spark, tmp_path):
    # One character per run: "f" = failed, "p" = passed, "b" = both, "-" = no calls.
    outcomes = {
        "f": ["error"] * 2,
        "p": ["success"],
        "b": ["success", "error"],
        "-": [],
    }
    calls = [
        make_call_record(f"r{i}", resource, status)
        for resource, runs in {
            "a": "f-bpfpff",
            "A": "-f------",
            "c": "fffp----",
        }.items()
        for i, outcome_code in enumerate(runs)
        for status in outcomes[outcome_code]
    ]
    assert result(spark, tmp_path, "api_failure_streaks", api_calls=calls) == [
        ("e", "a", "r0", "r2", 2, False),
        ("e", "a", "r6", "r7", 2, True),
        ("e", "c", "r0", "r2", 3, False),
    ]


def test_run_log_audit(spark, tmp_path):
    (
        valid_id,
        missing_calls_id,
        extra_calls_id,
        null_count_id,
        bad_start_id,
        uppercase_id,
    ) = (f"20260301T000000-0000000{c}" for c in "12345A")
    logged_counts = [
        (valid_id, 9),
        (valid_id, 1),
        (missing_calls_id, 2),
        (extra_calls_id, 1),
        (null_count_id, None),
        (uppercase_id, 0),
    ]
    run_log = [
        {
            "record_id": i,
            "run_id": run_id,
            "api_calls": n,
            "started_at": "2026-02-28T21:00:00.9-03:00",
        }
        for i, (run_id, n) in enumerate(logged_counts)
    ]
    run_log.append(
        {"record_id": 9, "run_id": bad_start_id, "api_calls": 1, "started_at": "n/a"}
    )
    calls = [
        make_call_record(run_id, "a")
        for run_id in (
            valid_id,
            missing_calls_id,
            extra_calls_id,
            extra_calls_id,
            null_count_id,
            "stray",
        )
    ]
    assert result(
        spark, tmp_path, "run_log_audit", run_log=run_log, api_calls=calls
    ) == [
        (missing_calls_id, "calls_missing", 1, 2),
        (extra_calls_id, "calls_extra", 2, 1),
        (bad_start_id, "bad_run_id", 0, 1),
        (bad_start_id, "calls_missing", 0, 1),
        (uppercase_id, "bad_run_id", 0, 0),
        ("stray", "no_record", 1, None),
    ]


def test_run_health_cards(spark, tmp_path):
    latest_run = {
        "run_id": "b",
        "status": "paused",
        "duration_seconds": 2.25,
        "api_calls": 7,
    }
    run_log = [
        {
            "record_id": 1,
            "run_id": "a",
            "status": "success",
            "data_latest_at": "2026-03-01",
        },
        {"record_id": 2, "api_errors": 0, "requested_channels": 3} | latest_run,
    ]
    tied_runs = [
        record | {"finished_at": "2026-03-05T11:07:09.9-03:00"} for record in run_log
    ]
    assert result(spark, tmp_path, "run_health_cards", run_log=tied_runs) == [
        (
            "b",
            "paused",
            "05/03/2026 14:07:09 UTC",
            "2.2s",
            "7 (0 erros)",
            "—",
            "01/03/2026 00:00:00 UTC",
        )
    ]


def test_quality_profile(spark, tmp_path):
    channels = [
        make_channel_record(i, "c", "a", 1, raw_count)
        for i, raw_count in enumerate(["1e3", "", None, "12.5"])
    ]
    channels += [
        channels[1],
        make_channel_record(9, "c", "a", 2, 1, ingested_at="2026-13-01"),
    ]
    videos = [
        make_video_record(i, "c", "a", "v", 1, video_duration=d)
        for i, d in enumerate(["PT", "P0D"])
    ]
    tables = {"bronze_channels": channels, "bronze_videos": videos}
    profile = result(spark, tmp_path, "bronze_quality_profile", **tables)
    assert len(profile) == 2 * 5 + 7 and set(profile) >= {
        ("bronze_channels", date(2026, 3, 1), "subscriber_count", 5, 1, 3),
        ("bronze_channels", date(2026, 3, 1), "ingested_at", 5, 0, 0),
        ("bronze_channels", date(2026, 3, 2), "ingested_at", 1, 0, 1),
        ("bronze_videos", date(2026, 3, 1), "video_duration", 2, 0, 1),
        ("bronze_videos", date(2026, 3, 1), "like_count", 2, 2, 0),
    }


def test_channel_attribute_history(spark, tmp_path):
    readings = [
        (1, None, None),
        (2, None, None),
        (3, "T", "br"),
        (4, "lost", "us"),
        (4, " T\t", "BR"),
    ]
    readings += [(5, "t", "BR"), (6, "T", "BR")]
    channels = [
        make_channel_record(
            i, "c", "a", day, 1, channel_title=title, channel_country=country
        )
        for i, (day, title, country) in enumerate(readings)
    ]
    assert result(
        spark, tmp_path, "channel_attribute_history", bronze_channels=channels
    ) == [
        ("a", 1, None, "UNKNOWN", at(1), at(3), False),
        ("a", 2, "T", "BR", at(3), at(5), False),
        ("a", 3, "t", "BR", at(5), at(6), False),
        ("a", 4, "T", "BR", at(6), None, True),
    ]


def test_subscriber_gain_frequency(spark, tmp_path):
    readings = [
        ("a", 1, 10),
        ("a", 2, 99),
        ("a", 2, None),
        ("a", 3, 14),
        ("a", 4, 14),
        ("a", 5, 12),
    ]
    readings += [("flat", 1, 3), ("flat", 2, 3), ("single", 1, 3), ("single", 2, None)]
    channels = [
        make_channel_record(i, "c", *reading) for i, reading in enumerate(readings)
    ]
    assert result(
        spark, tmp_path, "subscriber_gain_frequency", bronze_channels=channels
    ) == [
        ("a", 3, 1, 1, 2, 0.5, at(3)),
        ("flat", 1, 0, 0, 0, 0.0, None),
    ]


def test_theme_top_five(spark, tmp_path):
    counts = {
        "f": 5,
        "e": 5,
        "d": 6,
        "c": 7,
        "b": 8,
        "é": 9,
        "hidden": None,
        "plain": 99,
    }
    channels = [
        make_channel_record(i, "c", name, 2, n)
        for i, (name, n) in enumerate(counts.items())
    ]
    channels.append(make_channel_record(20, "c", "gone", 1, 999))
    assignments = [
        (handle, "games") for handle in ("@@É", "é", *"bcdef", "hidden", "gone")
    ]
    assignments += [("f", "Games"), ("plain", None)]
    themes = [
        {"channel_handle": handle, "theme": theme} for handle, theme in assignments
    ]
    top_channels = result(
        spark,
        tmp_path,
        "theme_top_five",
        bronze_channels=channels,
        channel_themes=themes,
    )
    assert top_channels == [
        ("Games", 1, "f", None, 5, None),
        *(
            ("games", rank, name, None, counts[name], None)
            for rank, name in enumerate("ébcde", 1)
        ),
    ]


def test_engagement_history(spark, tmp_path):
    videos = [
        make_video_record(1, "c", "a", "x", 1, view_count="0", like_count="4"),
        make_video_record(2, "c", "a", "x", 3, view_count="999"),
        make_video_record(
            3, "d", "a", "x", 3, view_count="8", video_published_at="2026-01-01T12:00Z"
        ),
        make_video_record(
            4,
            "c",
            "a",
            "y",
            3,
            comment_count="1",
            video_published_at="2026-01-30T11:59Z",
        ),
    ]
    assert result(spark, tmp_path, "engagement_history", bronze_videos=videos) == [
        ("a", at(1), 1, 0.0, 1.0, None),
        ("a", at(3), 2, 0.125, 0.5, 0.0),
    ]


def test_video_length_buckets(spark, tmp_path):
    readings = [
        ("PT1M", "4"),
        ("PT61S", "1"),
        ("PT20M", "4"),
        ("PT2M", None),
        ("PT20M1S", "0"),
    ]
    videos = [
        make_video_record(
            i,
            "c",
            "a",
            f"v{i}",
            2,
            video_duration=duration,
            view_count=views,
            like_count="1",
        )
        for i, (duration, views) in enumerate([*readings, ("P0D", None)])
    ]
    videos.append(make_video_record(9, "c", "former", "v0", 1, video_duration="PT1H"))
    assert result(
        spark, tmp_path, "video_length_performance", bronze_videos=videos
    ) == [
        ("a", "long", 1, 0.0, 0.0),
        ("a", "medium", 3, 2.5, 0.6),
        ("a", "short", 1, 4.0, 0.25),
        ("a", "unknown", 1, None, 0.0),
    ]


def test_launch_views(spark, tmp_path):
    views_by_video = {
        "exact": {2: 30, 3: 99},
        "between": {1: 0, 2: None, 5: 40},
        "unseen": {7: 0, 9: 0},
    }
    videos = [
        make_video_record(
            day,
            "c",
            "a",
            name,
            day,
            view_count=str(views),
            video_published_at="2026-03-01",
        )
        for name, views_by_day in views_by_video.items()
        for day, views in views_by_day.items()
    ]
    videos += [
        make_video_record(1, "c", "a", "undated", 1),
        videos[0] | {"video_id": "undated"},
    ]
    assert result(spark, tmp_path, "video_launch_views", bronze_videos=videos) == [
        ("between", 1, "a", at(1), 10.0, 20.0, 0.5),
        ("between", 3, "a", at(1), 30.0, 30.0, 1.0),
        ("exact", 1, "a", at(1), 30.0, 20.0, 1.5),
        ("unseen", 7, "a", at(1), 0.0, 0.0, None),
    ]


def test_quota_plan(spark, tmp_path):
    watchlist_entries = [
        ("c", "shared", "p", "0"),
        ("d", "shared", "p", "51"),
        ("c", "bare", "", "9"),
    ]
    watchlist_entries += [
        ("c", "empty", "p", "-1"),
        ("d", "small", "p", "50"),
        ("C", "hidden", "p", None),
    ]
    channels = [
        make_channel_record(
            i,
            client,
            name,
            2,
            1,
            uploads_playlist_id=playlist_id,
            video_count=video_count,
        )
        for i, (client, name, playlist_id, video_count) in enumerate(watchlist_entries)
    ]
    channels += [channels[0], make_channel_record(9, "gone", "shared", 1, 1)]
    assert result(
        spark, tmp_path, "watchlist_quota_plan", bronze_channels=channels
    ) == [
        ("C", 1, 0, 30, 30.0, 30 / 126),
        ("c", 3, 1, 48, 33.0, 48 / 126),
        ("d", 2, 1, 48, 33.0, 48 / 126),
    ]


def test_ranking_summary_and_reading_notes(spark, tmp_path):
    counts = dict(zip("abcdefg", [3_000, 1_500, 4, 3, 2, 2, None], strict=True))
    channels = [
        make_channel_record(i, "c", name, 2, n)
        for i, (name, n) in enumerate(counts.items())
    ]
    append_input_file(
        tmp_path,
        "bronze_channels",
        [*channels, make_channel_record(9, "c", "a", 1, 1, channel_title="Top")],
    )
    likes = enumerate("bag", 1)
    videos = [
        make_video_record(n, "c", name, name, 2, view_count="8", like_count=str(n))
        for n, name in likes
    ]
    summary = result(spark, tmp_path, "ranking_summary", bronze_videos=videos)
    assert summary[0] == (1, "a", 1, "*", "Top", 3_000, 0.25, 1.0, False, 2)
    assert [row[1:4] for row in summary[4:]] == [
        ("e", 5, "*"),
        ("f", 6, ""),
        ("g", None, ""),
    ]

    notes = result(spark, tmp_path, "quick_reading_notes")
    above_median_note, below_median_note = (
        f"O engajamento está {s} da mediana da watchlist (25.00%)."
        for s in ("acima", "abaixo")
    )
    assert [row[2:] for row in notes if row[1] in "abcg"] == [
        ("O canal selecionado lidera a watchlist em inscritos.", above_median_note),
        ("A distância para Top, líder em inscritos, é de 1.5 mil.", below_median_note),
        ("A distância para Top, líder em inscritos, é de 3 mil.", None),
        (None, above_median_note),
    ]

"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import rows, run_specification
from watchlake.plans.estimates import queries, sketches


def assert_quantiles(estimates, probabilities, values) -> None:
    values = sorted(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (probability + 0.002) * len(values) + 1
        assert bisect_right(values, estimate) >= (probability - 0.002) * len(values) - 1


@pytest.fixture(params=["small_dir", "rough_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, input_dir):
    rows_by_day = defaultdict(list)
    columns = ("client_name", "channel_id", "video_id", "ingested_at")
    for row in rows(run_specification(input_dir, "cleaned_videos"), *columns):
        for day in (row[-1].date(), None) if row[-1] else ():
            rows_by_day[day].append(row)
    expected = {
        day: (
            len(day_rows),
            *(pytest.approx(len(set(c)), 0.03, 1) for c in zip(*day_rows, strict=True)),
        )
        for day, day_rows in rows_by_day.items()
    }
    estimates = rows(queries.approx_history_counts(spark, input_dir))
    assert {row[0]: row[1:] for row in estimates} == expected


def test_approx_call_latency_is_within_tolerance(spark, input_dir):
    durations_by_group = defaultdict(list)
    calls = rows(
        run_specification(input_dir, "typed_calls"),
        "called_at",
        "endpoint",
        "duration_ms",
    )
    for called_at, endpoint, duration in calls:
        if called_at:
            durations_by_group[called_at.date(), endpoint].append(duration)
    for day, endpoint, *stats in rows(queries.approx_call_latency(spark, input_dir)):
        durations = durations_by_group.pop((day, endpoint))
        assert stats[:2] == [len(durations), max(durations)]
        assert_quantiles(stats[2:], (0.5, 0.95, 0.99), durations)
    assert not durations_by_group


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    channel_id_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 600 IN (1, 2, 4) THEN 'just heavy'
                         WHEN id % 600 IN (5, 7) THEN 'light' ELSE string(id) END AS channel_id"""
    videos_df = spark.range(600_000, numPartitions=6).selectExpr(channel_id_expr)
    assert rows(sketches.find_heavy_hitter_channels(videos_df)) == [
        ("just heavy", pytest.approx(3_000, abs=200), 600_000),
        ("third", pytest.approx(200_000, abs=200), 600_000),
    ]

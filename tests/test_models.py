"""Tests for model invariants and held-out accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.support import df_from_records, rows, run_specification, make_video_record
from watchlake.plans.models import peers, queries, themes
from watchlake.sources.schemas import BRONZE_VIDEOS, CHANNEL_THEMES, GOLD


def make_snapshot_df(spark, *feature_rows: tuple):
    fields = ("subscriber_count", "engagement_rate", "videos_per_week")
    channels = [
        {
            "channel_id": f"ch{i}",
            "is_owner": True,
            **dict(zip(fields, values, strict=True)),
        }
        for i, values in enumerate(feature_rows)
    ]
    return df_from_records(spark, GOLD["mart_channel_snapshot"], *channels)


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, distinct):
    feature_rows = [(10**i, 0.1, 2.0) for i in range(distinct)] + [(1, 0.1, 2.0)] * 30
    profiles = peers.ChannelProfiles.of(
        make_snapshot_df(spark, *feature_rows, (5, 0.0, 1.0), (None, 0.1, 1.0))
    )
    assignments = sorted(
        set(rows(peers.segment_channels(profiles), *peers.PROFILE_FEATURES, "segment"))
    )
    assert len(assignments) == distinct and {row[1:3] for row in assignments} == {
        (0.0, 0.0)
    }
    segment_ids = [row[3] for row in assignments]
    assert segment_ids == sorted(segment_ids) and set(segment_ids) == set(
        range(1, min(distinct, 5) + 1)
    )


def test_equal_subscriber_counts_yield_zero_slope_and_no_role_models(spark):
    snapshot_df = make_snapshot_df(spark, (7, 0.1, 1.0), (7, 0.2, 1.0), (7, 0.3, 1.0))
    fit = rows(
        peers.fit_engagement_regression(snapshot_df),
        "channel_id",
        "slope",
        "above_expected",
    )
    assert fit == [("ch0", 0.0, False), ("ch1", 0.0, False), ("ch2", 0.0, True)]
    assert peers.find_role_models(peers.ChannelProfiles.of(snapshot_df)).isEmpty()


def test_held_out_theme_accuracy_beats_majority_class_baseline(spark, small_dir):
    predictions = rows(queries.theme_classifier(spark, small_dir))
    label_counts = Counter(theme for _, theme, _ in predictions if theme)
    assert {predicted for _, _, predicted in predictions} <= set(label_counts)
    num_correct = sum(theme == predicted for _, theme, predicted in predictions)
    assert (
        num_correct / label_counts.total()
        >= max(label_counts.values()) / label_counts.total() + 0.25
    )


def test_theme_classifier_has_no_label_leakage(spark):
    titles = {"a": "goal goal", "b": "recipe", "both": "Goal!", "mute": None}
    video_records = [
        make_video_record(1, "c", name, name, 1, video_title=title)
        for name, title in titles.items()
    ]

    def classify(*labels: tuple) -> list[tuple]:
        label_records = [
            {"channel_handle": handle, "theme": theme} for handle, theme in labels
        ]
        videos_df = df_from_records(spark, BRONZE_VIDEOS, *video_records)
        return rows(
            themes.classify_channel_themes(
                videos_df, df_from_records(spark, CHANNEL_THEMES, *label_records)
            )
        )

    labels = [("@@A", "sport"), ("both", "sport"), ("@both", "music"), ("mute", None)]
    assert [row[2] for row in classify(*labels)] == [None] * 4
    assert classify(*labels, ("B", "cooking")) == [
        ("a", "sport", "cooking"),
        ("b", "cooking", "sport"),
        ("both", None, "sport"),
        ("mute", None, "cooking"),
    ]

"""Test that streams converge to batch results across input orders, batch splits and restarts."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_results_equal,
    at,
    make_channel_record,
    list_data_files,
    append_input_file,
    df_from_records,
    rows,
    run_specification,
    make_video_record,
)
from watchlake.plans.silver.history import filter_snapshot_rows
from watchlake.sources.schemas import BRONZE_CHANNELS, BRONZE_VIDEOS
from watchlake.sources.tail import RecomputeRange
from watchlake.streaming import queries, updates
from watchlake.streaming.schedule import Schedule
from watchlake.streaming.tables import StreamingTables

ONE_FILE_PER_BATCH = Schedule(files_per_batch=1)


def shuffle_and_split(input_dir: str, table_name: str) -> list[pa.Table]:
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(6).sample(range(table.num_rows), table.num_rows)
    return [table.take(shuffled_indices[offset::3]) for offset in range(3)]


def test_dedup_emits_each_key_once_across_restarts(spark, lake, rough_dir, tmp_path):
    key_cols = ("client_name", "channel_id", "ingested_at")
    output_rows = []
    for chunk in shuffle_and_split(rough_dir, "bronze_channels"):
        input_dir = append_input_file(tmp_path, "bronze_channels", chunk)
        previous_rows, output_rows = output_rows, rows(
            queries.stream_snapshot_dedup(spark, input_dir, lake.root)
        )
        assert set(previous_rows) <= set(output_rows)
    input_rows = rows(
        run_specification(input_dir, "cleaned_channels"),
        *key_cols,
        "landing_id",
        "subscriber_count",
    )
    assert [row[:3] for row in output_rows] == sorted(
        {row[:3] for row in input_rows if row[2]}
    )
    assert set(output_rows) <= set(input_rows)


def test_dedup_keeps_all_keys_despite_late_files_and_outlier_timestamps(
    spark, lake, tmp_path
):
    batches = [
        [
            make_channel_record(1, "c", "known", 9, 1),
            make_channel_record(
                2, "c", "wild landing", 9, 1, landed_at=at(9).replace(year=2030)
            ),
            make_channel_record(3, "c", "wild time", 9, 1, ingested_at="2999-01-01"),
        ],
        [
            make_channel_record(4, "c", "known", 9, 1, landed_at=at(10)),
            make_channel_record(
                5, "c", "years old", 1, 1, landed_at=at(1).replace(year=2020)
            ),
            make_channel_record(6, "c", "ordinary", 10, 1),
        ],
    ]
    for records in batches:
        input_dir = append_input_file(tmp_path, "bronze_channels", records)
        deduplicated_df = queries.stream_snapshot_dedup(
            spark, input_dir, lake.root, lateness="2 days"
        )
    assert rows(deduplicated_df, "landing_id") == [(1,), (2,), (3,), (5,), (6,)]


def test_dedup_state_expires_after_allowed_lateness(spark, lake, tmp_path):
    for i, name in enumerate(["forgotten", "other", "forgotten"]):
        input_dir = append_input_file(
            tmp_path, "bronze_channels", [make_channel_record(i, "c", name, 1, 1)]
        )
        deduplicated_df = queries.stream_snapshot_dedup(
            spark, input_dir, lake.root, lateness="1 millisecond"
        )
    assert rows(deduplicated_df, "landing_id") == [(0,), (1,), (2,)]


def test_micro_batch_reads_and_rewrites_only_affected_data(spark, lake):
    tables = StreamingTables(lake)
    history = [make_channel_record(day, "c", "a", day, day) for day in (1, 2, 3)]
    updates.update_growth(tables, df_from_records(spark, BRONZE_CHANNELS, *history))
    (first_day_file,) = list_data_files(tables.growth.path, "*2026-03-01")
    files_before = list_data_files(tables.growth.path)
    original_bytes = first_day_file.read_bytes()

    # Corrupt the first day's partition so that any attempt to read it fails.
    first_day_file.write_bytes(b"not parquet")
    noon_fields = {"ingested_at": "2026-03-03T12:00Z"}
    batch = [
        make_channel_record(8, "c", "a", 3, 7, **noon_fields),
        make_channel_record(9, "c", "new", 3, 1, **noon_fields),
    ]
    updates.update_growth(tables, df_from_records(spark, BRONZE_CHANNELS, *batch))
    first_day_file.write_bytes(original_bytes)
    assert files_before < list_data_files(tables.growth.path)
    deltas = rows(
        tables.growth.read(), "channel_id", "ingested_at", "delta_subscribers"
    )
    assert deltas[-2:] == [("a", at(3, 12), 4), ("new", at(3, 12), None)]

    late_df = filter_snapshot_rows(
        df_from_records(
            spark,
            BRONZE_CHANNELS,
            make_channel_record(10, "c", "new", 1, 1),
            make_channel_record(11, "c", "a", 4, 1),
        )
    )
    recompute_df = RecomputeRange(
        tables.growth, ["channel_id"], "channel_id", late_df
    ).of(tables.growth)
    assert rows(recompute_df, "channel_id") == [("new",)]


def test_late_record_corrects_next_delta_across_gaps(spark, lake):
    tables = StreamingTables(lake)
    for records in (
        [
            make_channel_record(1, "c", "a", 1, 10),
            make_channel_record(2, "c", "a", 9, 50),
            make_channel_record(3, "c", "b", 4, 1),
        ],
        [
            make_channel_record(4, "c", "a", 5, 20),
            make_channel_record(5, "c", "b", 5, 3),
            make_channel_record(6, "c", "new", 5, 7),
        ],
    ):
        updates.update_growth(tables, df_from_records(spark, BRONZE_CHANNELS, *records))
    assert rows(
        tables.growth.read(), "channel_id", "ingested_at", "delta_subscribers"
    ) == [
        ("a", at(1), None),
        ("a", at(5), 10),
        ("a", at(9), 30),
        ("b", at(4), None),
        ("b", at(5), 2),
        ("new", at(5), None),
    ]


def test_corrected_record_retracts_alerts(spark, lake):
    tables = StreamingTables(lake)

    def update_and_read_alerts(*records) -> list[tuple]:
        updates.update_alerts(tables, df_from_records(spark, BRONZE_CHANNELS, *records))
        return rows(tables.alerts.read(), "channel_id", "status_top5")

    def make_snapshot(day: int, ch6_subscribers: int) -> list[dict]:
        counts = enumerate([90, 80, 70, 60, 50, ch6_subscribers], 1)
        return [
            make_channel_record(day * 10 + i, "c", f"ch{i}", day, count)
            for i, count in counts
        ]

    assert update_and_read_alerts(*make_snapshot(1, ch6_subscribers=40)) == []
    assert update_and_read_alerts(*make_snapshot(5, ch6_subscribers=55)) == [
        ("ch5", "saiu"),
        ("ch6", "entrou"),
    ]
    assert update_and_read_alerts(make_channel_record(99, "c", "ch6", 5, 45)) == []


def test_late_record_updates_tracking_start_and_first_seen_time(spark, lake):
    tables = StreamingTables(lake)

    def update_and_read_uploads(*records) -> list[tuple]:
        updates.update_uploads(tables, df_from_records(spark, BRONZE_VIDEOS, *records))
        return rows(tables.uploads.read(), "video_id", "delay_seconds")

    published = {"video_published_at": "2026-03-02T23:59:58.5Z"}
    assert (
        update_and_read_uploads(make_video_record(1, "c", "a", "v", 4, **published))
        == []
    )
    assert update_and_read_uploads(make_video_record(2, "c", "a", "older", 1)) == [
        ("v", 86_401)
    ]
    assert update_and_read_uploads(
        make_video_record(3, "c", "a", "v", 3, **published)
    ) == [("v", 1)]
    assert (
        update_and_read_uploads(
            make_video_record(4, "c", "a", "v", 3, video_published_at="unknown")
        )
        == []
    )

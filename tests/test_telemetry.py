"""Test run records, the API call log, layer captures and the telemetry job."""

from __future__ import annotations

import pytest
from tests.support import (
    assert_results_equal,
    at,
    make_channel_record,
    append_input_file,
    rows,
    run_specification,
)
from watchlake.plans.silver.queries import silver_channels
from watchlake.plans.telemetry import queries
from watchlake.sources.schemas import LAYER_CAPTURES


def test_run_health_uses_data_timestamp_from_latest_run_with_data(spark, tmp_path):
    assert queries.run_health(spark, str(tmp_path)).isEmpty()
    fields = ("record_id", "run_id", "status", "finished_at", "data_latest_at")
    run_log = [
        (1, "good", "partial", "2026-03-01T01:00Z", "2026-03-01"),
        (2, "failed", "error", "2026-03-02T01:00Z", "2026-03-02"),
        (3, "untimed", "success", "n/a", "2026-03-03"),
    ]
    input_dir = append_input_file(
        tmp_path, "run_log", [dict(zip(fields, row, strict=True)) for row in run_log]
    )
    health_df = queries.run_health(spark, input_dir)
    assert rows(health_df, "run_id", "status_label", "last_data_at") == [
        ("failed", "Erro", at(1))
    ]

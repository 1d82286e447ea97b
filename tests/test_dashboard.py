"""Tests for dashboard selections and the job that refreshes all views."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_results_equal,
    at,
    make_channel_record,
    append_input_file,
    rows,
    run_specification,
    make_video_record,
)
from watchlake.jobs.dashboard import dashboard_refresh
from watchlake.plans.dashboard import queries
from watchlake.plans.dashboard.headings import with_headings
from watchlake.plans.gold.queries import gold_build
from watchlake.plans.telemetry.queries import run_history

OPERATIONS_VIEWS = ("run_health", "run_history", "last_run_errors")


def test_with_headings_preserves_unmapped_columns(spark, tiny_dir):
    view = run_history(spark, tiny_dir).select("run_id", "status", "error_message")
    assert with_headings(view, "run_history").columns == [
        "run_id",
        "Status",
        "Resumo dos erros",
    ]
    assert with_headings(view, "kpi_cards").columns == view.columns

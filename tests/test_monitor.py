"""Tests for one-off and scheduled monitoring runs, including reruns, restarts and failures."""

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
from watchlake.streaming.schedule import Schedule


def make_failing_stub(message: str):
    def fail(*_):
        raise OSError(message)

    return fail


@pytest.mark.parametrize("minutes", [0, -1, float("nan")])
def test_schedule_interval_must_be_positive(minutes):
    with pytest.raises(ValueError, match="above zero"):
        Schedule(minutes)

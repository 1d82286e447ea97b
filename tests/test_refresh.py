"""Test that gold refreshes match a full rebuild and that builds are published atomically."""

from __future__ import annotations

from datetime import date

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
from watchlake.plans.gold.queries import gold_build
from watchlake.sources.schemas import GOLD


def assert_gold_matches_specs(lake, input_dir):
    for name, table in lake.gold.items():
        assert_results_equal(table.read(), run_specification(input_dir, name))


def test_only_first_of_two_concurrent_builds_is_published(lake):
    first_draft, second_draft = (lake.build().draft(inherit=False) for _ in range(2))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()

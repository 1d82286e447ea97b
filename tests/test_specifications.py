"""Test that every query expressible in SQL returns the same rows as its specification."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from tests.support import (
    assert_results_equal,
    get_explain_plan,
    settings,
    run_specification,
)
from watchlake import specs
from watchlake.catalog import QUERIES

QUERIES_WITH_SPECS = [name for name in QUERIES if name in specs.names()]


@pytest.mark.parametrize("other", [[1.0], [1.0, 1.0], [1.0, 0.0], [1.000001, None]])
def test_assert_results_equal_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_results_equal(pa.table({"x": [1.0, None]}), pa.table({"x": other}))

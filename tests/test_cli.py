"""Tests for the command-line interface."""

from __future__ import annotations

import pytest
from tests.support import assert_results_equal, rows, run_specification
from watchlake.catalog import QUERIES
from watchlake.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        QUERIES
    )


def test_run_writes_to_the_given_lake_and_output(spark, lake, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    options = ["--input", tiny_dir, "--lake", lake.root, "--output", output_dir]
    assert main(["run", "run_log_upsert", *options]) == 0
    assert_results_equal(
        spark.read.parquet(output_dir), run_specification(tiny_dir, "run_log_upsert")
    )
    assert not lake.runs.is_empty()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["dim_client", "--interval-minutes", "5"], "takes no schedule"),
    ],
)
def test_rejects_invalid_options(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--input", "anywhere"])
    assert complaint in capsys.readouterr().err


def test_check_gold_fails_when_directory_is_missing(lake):
    assert main(["check-gold", lake.gold_dir]) == 1

"""Shared test fixtures: a local Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rough_data import write_dirty_copy
from tests.support import LARGE_SCALE_CONF, settings
from watchlake.session import CHECKPOINT_SETTING, build_session
from watchlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_copy(tiny_dir, output_dir)
    return output_dir


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def cluster_paths(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths normally used only for very large datasets."""
    with settings(spark, LARGE_SCALE_CONF):
        yield

"""Test partitioned tables, landing zone scans and shared folder configuration."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, list_data_files, rows, df_from_tuples
from watchlake.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)
from watchlake.sources.files import scan_landing_zone
from watchlake.sources.schemas import TIMESTAMP, LONG, STRING, columns
from watchlake.sources.table import SNAPSHOT_DAY_PARTITIONING, PartitionedTable

SCHEMA = columns(key=STRING, ingested_at=TIMESTAMP, version=LONG, note=STRING)


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    partitioned_table = PartitionedTable(
        spark,
        str(tmp_path / "t"),
        SCHEMA,
        SNAPSHOT_DAY_PARTITIONING,
        ["key", "ingested_at"],
        ["version"],
    )
    assert partitioned_table.is_empty() and partitioned_table.read().schema == SCHEMA
    initial_rows = [
        ("a", at(1), 5, "old"),
        ("a", at(2), 5, "old"),
        ("b", None, 5, "old"),
    ]
    partitioned_table.upsert(df_from_tuples(spark, SCHEMA, initial_rows * 2))
    return partitioned_table


def test_upsert_keeps_highest_version_and_is_idempotent(spark, table):
    batch = [("a", at(2), 4, "stale"), ("b", None, 6, "newer"), ("c", at(2), 1, "new")]
    unchanged_files = list_data_files(table.path, "*2026-03-01")
    for _ in range(2):
        table.upsert(df_from_tuples(spark, SCHEMA, batch))
        assert [row[-1] for row in rows(table.read())] == ["old", "old", "newer", "new"]
    assert (
        unchanged_files
        and list_data_files(table.path, "*2026-03-01") == unchanged_files
    )


def test_upsert_of_new_keys_and_duplicates_does_not_rewrite_files(spark, table):
    files_before = list_data_files(table.path)
    table.upsert(
        df_from_tuples(
            spark, SCHEMA, [("a", at(2), 5, "old"), ("a", at(2, 4), 1, "later")]
        )
    )
    assert files_before < list_data_files(table.path) and table.read().count() == 4


def test_empty_batch_and_failed_write_leave_files_unchanged(spark, table, monkeypatch):
    files_before = list_data_files(table.path)
    table.upsert(df_from_tuples(spark, SCHEMA, []))

    original_writer = PartitionedTable._writer

    def failing_writer(self, merged_df, _):
        failing_col = F.when(
            F.col("note") == "lost", F.raise_error("disk full")
        ).otherwise("")
        return original_writer(
            self, merged_df.withColumn("note", failing_col), regroup=False
        )

    monkeypatch.setattr(PartitionedTable, "_writer", failing_writer)
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(df_from_tuples(spark, SCHEMA, [("a", at(1), 9, "lost")]))
    assert list_data_files(table.path) == files_before


def test_revise_rewrites_only_changed_partitions_and_can_empty_them(spark, table):
    unchanged_files = list_data_files(table.path, "*2026-03-01")
    expected = [("a", at(1), 5, "old"), ("c", at(3), 1, "new")]
    table.revise(table.read(), df_from_tuples(spark, SCHEMA, expected))
    assert rows(table.read()) == expected
    assert list_data_files(table.path, "*2026-03-01") == unchanged_files


def test_overwrite_removes_existing_partitions(spark, table):
    table.overwrite(df_from_tuples(spark, SCHEMA, [("z", at(9), 1, "only")]))
    assert rows(table.read(), "note") == [("only",)]


def test_landing_zone_matches_columns_by_name(spark, tmp_path):
    schema = columns(a=STRING, b=LONG, c=STRING)
    landing_dir = tmp_path / "zone"
    assert scan_landing_zone(spark, str(landing_dir), schema).columns == [
        "a",
        "b",
        "c",
        "source_file",
    ]
    landing_dir.mkdir()
    (landing_dir / "notes.txt").write_text("not a table")
    assert scan_landing_zone(spark, str(landing_dir), schema).isEmpty()

    df_from_tuples(spark, "b long, a string", [(1, "old")]).write.parquet(
        str(landing_dir / "older")
    )
    df_from_tuples(spark, schema, [("new", 2, "x")]).write.parquet(
        str(landing_dir / "newer")
    )
    new_row, old_row = rows(scan_landing_zone(spark, str(landing_dir), schema))
    assert (new_row[:3], old_row[:3]) == (("new", 2, "x"), ("old", 1, None))
    assert Path(old_row[3]).parent.name == "older"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert (
        spark.conf.get(CHECKPOINT_SETTING)
        in new_scratch_path(spark)
        != new_scratch_path(spark)
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]

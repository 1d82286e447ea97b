"""Data lake layout: table paths, keys and partitioning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.functions.clock import utc_day
from watchlake.functions.parsing import instant
from watchlake.functions.run_ids import run_day
from watchlake.session import new_scratch_path, apply_scan_defaults
from watchlake.sources import schemas
from watchlake.sources.builds import Build, VersionedTable
from watchlake.sources.table import (
    SNAPSHOT_DAY_PARTITIONING,
    PartitionedTable,
    Partitioning,
    Table,
)

CHANNEL_KEY = ("client_name", "channel_id", "ingested_at")
VIDEO_KEY = ("video_id", "ingested_at", "client_name")

# Higher values mean a later load. Imported history has no run ID, so it sorts before all rows
# from runs. The ordering is deterministic regardless of the order in which runs are processed.
LOAD_ORDER = ("run_id", "file_key", "landing_id")

_RUN_DAY_PARTITIONING = Partitioning("run_date", lambda: run_day("run_id"))
_RUN_MONTH_PARTITIONING = Partitioning(
    "run_month", lambda: F.trunc(run_day("run_id"), "month")
)
_CAPTURE_MONTH_PARTITIONING = Partitioning(
    "capture_month", lambda: F.trunc(utc_day(instant(F.col("captured_at"))), "month")
)

# Columns recorded in the change log for each changed silver row.
_CHANGE_LOG_SCHEMAS = {
    "channels": schemas.columns(
        channel_id=schemas.STRING, ingested_at=schemas.TIMESTAMP
    ),
    "videos": schemas.columns(ingested_at=schemas.TIMESTAMP),
}


class Lake:
    """The lake's tables under one root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        apply_scan_defaults(spark)
        self.spark = spark
        self.root = root = root or new_scratch_path(spark)

        self.bronze_channels = Table(
            spark, f"{root}/bronze/channels", schemas.LANDED_CHANNELS
        )
        self.bronze_videos = Table(
            spark, f"{root}/bronze/videos", schemas.LANDED_VIDEOS
        )
        self.backlog = Table(spark, f"{root}/progress/backlog", schemas.PENDING_RUNS)

        self.silver_channels = PartitionedTable(
            spark,
            f"{root}/silver/channels",
            schemas.columns(schemas.SILVER_CHANNELS, schemas.LINEAGE),
            SNAPSHOT_DAY_PARTITIONING,
            keys=CHANNEL_KEY,
            version=LOAD_ORDER,
            journal=partial(self._note_changes, "channels"),
            is_bulky=True,
        )
        self.silver_videos = PartitionedTable(
            spark,
            f"{root}/silver/videos",
            schemas.columns(schemas.SILVER_VIDEOS, schemas.LINEAGE),
            SNAPSHOT_DAY_PARTITIONING,
            keys=VIDEO_KEY,
            version=LOAD_ORDER,
            journal=partial(self._note_changes, "videos"),
            is_bulky=True,
        )

        self.gold_dir = f"{root}/gold"

        telemetry_dir = f"{root}/telemetry"
        self.runs = PartitionedTable(
            spark,
            f"{telemetry_dir}/runs",
            schemas.RUNS,
            _RUN_MONTH_PARTITIONING,
            ["run_id"],
            ["record_id"],
        )
        self.calls = PartitionedTable(
            spark, f"{telemetry_dir}/calls", schemas.CALLS, _RUN_DAY_PARTITIONING
        )
        self.failures = PartitionedTable(
            spark,
            f"{telemetry_dir}/failures",
            schemas.FAILURES,
            _RUN_DAY_PARTITIONING,
            ["run_id", "task_no"],
        )
        self.captures = PartitionedTable(
            spark,
            f"{telemetry_dir}/captures",
            schemas.CAPTURES,
            _CAPTURE_MONTH_PARTITIONING,
            keys=["captured_at", "layer", "table_name"],
        )

    def build(self) -> Build:
        """Return the latest published gold build."""
        return Build.published(self.spark, self.gold_dir)

    @property
    def gold(self) -> dict[str, VersionedTable]:
        """The seven gold tables of the current build, keyed by name."""
        build = self.build()
        return {name: build[name] for name in schemas.GOLD}

    def changes(self, since_build: Build, table_name: str) -> Table:
        """Return the change log for silver ``channels`` or ``videos`` since a build was published."""
        path = f"{self.root}/progress/changes/{since_build.number}/{table_name}"
        return Table(self.spark, path, _CHANGE_LOG_SCHEMAS[table_name])

    def _note_changes(self, table_name: str, df: DataFrame) -> None:
        """Log changes ahead of the silver write, so gold can catch up even after a crash."""
        build = self.build()
        if build.follows_silver:
            changed_keys = (
                df.filter("ingested_at IS NOT NULL")
                .select(*_CHANGE_LOG_SCHEMAS[table_name].names)
                .distinct()
            )
            if not changed_keys.isEmpty():
                self.changes(build, table_name).append(changed_keys)

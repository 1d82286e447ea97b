"""Read a stored gold folder after validating that it has the tables the dashboard needs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.functions.clock import utc_day
from watchlake.operators.keyed import KeySet
from watchlake.operators.lineage import materialize
from watchlake.plans.gold.series import get_latest_video_facts, with_video_attributes
from watchlake.plans.silver.history import (
    filter_to_snapshot,
    get_max_timestamp,
    prefilter_to_boundary,
)
from watchlake.sources.builds import Build, open_gold_table
from watchlake.sources.files import path_exists
from watchlake.sources.schemas import GOLD
from watchlake.sources.table import SNAPSHOT_DAY_PARTITIONING

REQUIRED_TABLES = (
    "dim_channel",
    "dim_client",
    "fact_channel_stats",
    "mart_channel_growth",
    "mart_channel_snapshot",
)


class GoldValidationError(ValueError):
    """A gold folder failed validation: ``no_folder``, ``missing_tables`` or ``empty_snapshot``."""

    def __init__(
        self, path: str, status: str, missing_tables: str | None = None
    ) -> None:
        super().__init__(
            f"{path}: {status}" + (f" ({missing_tables})" if missing_tables else "")
        )
        self.verdict = status
        self.missing = missing_tables


class GoldFolder:
    """Reader for the stored gold tables, exposing the same attribute names as ``StarSchema``.

    The folder holds either published builds, of which the latest is read, or one plain directory
    per table. The two video tables are optional and read as empty when absent, and missing columns
    read as null. Any other validation failure raises ``GoldValidationError``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path_exists(spark, path):
            raise GoldValidationError(path, "no_folder")
        build = Build.published(spark, path)
        self._tables = tables = {
            name: (
                build[name]
                if build.number
                else open_gold_table(spark, f"{path}/{name}", name)
            )
            for name in GOLD
        }
        missing_tables = [name for name in REQUIRED_TABLES if not tables[name].exists()]
        if missing_tables:
            raise GoldValidationError(path, "missing_tables", ", ".join(missing_tables))
        if tables["mart_channel_snapshot"].is_empty():
            raise GoldValidationError(path, "empty_snapshot")

        self.dim_client = tables["dim_client"].read()
        self.dim_channel = tables["dim_channel"].read()
        self.dim_video = tables["dim_video"].read()
        self.fact_channel_stats = tables["fact_channel_stats"].read()
        self.fact_video_stats = tables["fact_video_stats"].read()
        self.mart_channel_growth = tables["mart_channel_growth"].read()
        self.mart_channel_snapshot = tables["mart_channel_snapshot"].read()
        self.current_channels = self.mart_channel_snapshot

    def last_collected_videos(self, channels: KeySet) -> DataFrame:
        """Return the videos in each given channel's latest video snapshot, with their attributes.

        Older partitions are scanned only for channels that have no videos on the latest day.
        """
        facts = self._tables["fact_video_stats"].scan()
        is_recent = F.col(SNAPSHOT_DAY_PARTITIONING.name) >= utc_day(self._newest)
        matched_facts = channels.keep(facts.filter(is_recent))
        unmatched_channels = channels.without(matched_facts)
        if not unmatched_channels.is_empty():
            matched_facts = matched_facts.union(
                unmatched_channels.keep(facts.filter(~is_recent.eqNullSafe(True)))
            )
        latest_facts = materialize(
            get_latest_video_facts(
                prefilter_to_boundary(matched_facts, ["channel_id"], F.max)
            )
        )
        video_attributes = KeySet(latest_facts, "video_id").keep(self.dim_video)
        return materialize(with_video_attributes(latest_facts, video_attributes))

    @cached_property
    def current_growth(self) -> DataFrame:
        """The growth rows of the latest snapshot, read from that day's partition only."""
        return filter_to_snapshot(
            self._tables["mart_channel_growth"].scan(), self._newest
        )

    @cached_property
    def _newest(self) -> Column:
        return get_max_timestamp(self.mart_channel_snapshot)


def check_gold(spark: SparkSession, path: str) -> DataFrame:
    """Validate a gold folder and return its status as a single row.

    The snapshot and video fact row counts are null unless the status is ``ok``.
    """
    status, missing_tables = "ok", None
    row_counts = [F.lit(None).cast("bigint")] * 2
    try:
        gold = GoldFolder(spark, path)
    except GoldValidationError as error:
        status, missing_tables = error.verdict, error.missing
    else:
        tables = (gold.mart_channel_snapshot, gold.fact_video_stats)
        row_counts = [table.agg(F.count("*")).scalar() for table in tables]
    return spark.range(1, numPartitions=1).select(
        F.lit(status).alias("verdict"),
        F.lit(missing_tables).cast("string").alias("missing_tables"),
        row_counts[0].alias("snapshot_rows"),
        row_counts[1].alias("video_fact_rows"),
    )

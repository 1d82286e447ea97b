"""Versioned builds of the gold layer, published atomically.

Each build writes to its own directories, ``builds/TABLE/build=ID``, and is committed by writing a
small manifest to ``published`` as the final step. For date-partitioned tables, the manifest maps
each partition to the build that wrote it. Incremental builds therefore reuse unchanged partitions
from earlier builds, and all files are immutable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchlake.sources import schemas
from watchlake.sources.files import create_file, empty_table, list_folder, read_file
from watchlake.sources.table import (
    SNAPSHOT_DAY_PARTITIONING,
    PartitionedTable,
    Day,
    Table,
)

# These tables grow with every snapshot, so they are partitioned by date.
TIME_SERIES_TABLES = ("fact_channel_stats", "fact_video_stats", "mart_channel_growth")

_TABLE_SCHEMAS = schemas.GOLD | schemas.GOLD_STATE
_WHOLE_TABLE_KEY = ""


def open_gold_table(spark: SparkSession, path: str, name: str) -> Table:
    """Open the gold table ``name`` as an unversioned table at ``path``."""
    if name in TIME_SERIES_TABLES:
        return PartitionedTable(
            spark, path, _TABLE_SCHEMAS[name], SNAPSHOT_DAY_PARTITIONING, is_bulky=True
        )
    return Table(spark, path, _TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class VersionedTable:
    """A table as of one build. ``parts`` maps each partition, or the whole table, to a build ID."""

    spark: SparkSession
    root: str
    schema: StructType
    is_series: bool
    parts: Mapping[str, str]

    @property
    def paths(self) -> list[str]:
        """The directories containing the table's data files."""
        return [
            f"{self.root}/build={build_id}/{part}"
            for part, build_id in self.parts.items()
        ]

    def exists(self) -> bool:
        return bool(self.parts)

    def is_empty(self) -> bool:
        return self.scan().isEmpty()

    def days(self) -> set[Day]:
        """Return the partition dates of a time series table."""
        return {SNAPSHOT_DAY_PARTITIONING.value_of(part) for part in self.parts}

    def scan(self) -> DataFrame:
        """Read the table. Time series tables include the date column for partition pruning."""
        schema = (
            SNAPSHOT_DAY_PARTITIONING.added_to(self.schema)
            if self.is_series
            else self.schema
        )
        if not self.parts:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schemas.columns(schema, build=schemas.STRING))
        return reader.option("basePath", self.root).parquet(*self.paths).drop("build")

    def read(self) -> DataFrame:
        """Read the table with exactly the columns in its declared schema."""
        return self.scan().select(*self.schema.names)

    def read_dates(self, dates: Collection[Day]) -> DataFrame:
        """Read the given date partitions of a time series table, pruning all others."""
        return (
            self.scan()
            .filter(SNAPSHOT_DAY_PARTITIONING.is_in(dates))
            .select(*self.schema.names)
        )


class Build:
    """One version of the gold tables. Build 0 is the initial empty state."""

    def __init__(
        self,
        spark: SparkSession,
        gold_dir: str,
        number: int,
        parts: Mapping[str, Mapping[str, str]],
    ) -> None:
        self.spark = spark
        self.folder = gold_dir
        self.number = number
        self._parts = dict(parts)

    @classmethod
    def published(cls, spark: SparkSession, gold_dir: str) -> Build:
        """Load the latest published build. It remains readable after newer builds are published."""
        manifests = [
            name
            for name in list_folder(spark, f"{gold_dir}/published")
            if name[0].isdigit()
        ]
        if not manifests:
            return cls(spark, gold_dir, 0, {})
        manifest = json.loads(
            read_file(spark, f"{gold_dir}/published/{max(manifests)}")
        )
        return cls(spark, gold_dir, manifest["number"], manifest["tables"])

    def __getitem__(self, name: str) -> VersionedTable:
        root = f"{self.folder}/builds/{name}"
        parts = self._parts.get(name, {})
        return VersionedTable(
            self.spark, root, _TABLE_SCHEMAS[name], name in TIME_SERIES_TABLES, parts
        )

    @property
    def follows_silver(self) -> bool:
        """Whether the build derives from its lake's silver layer and can be updated incrementally."""
        return self["roster"].exists()

    def draft(self, *, inherit: bool) -> StagedBuild:
        """Stage the next build, optionally inheriting this build's tables."""
        return StagedBuild(
            self.spark, self.folder, self.number + 1, self._parts if inherit else {}
        )


class StagedBuild(Build):
    """An in-progress build, invisible to other readers until ``publish`` is called."""

    def write(
        self, name: str, df: DataFrame, dates: Collection[Day] | None = None
    ) -> None:
        """Overwrite the table with ``df``, or only the ``dates`` partitions of a time series table.

        ``df`` is not repartitioned: each task writes one file per date in its data.
        """
        build_id = f"{self.number}-{uuid.uuid4().hex[:12]}"
        table = open_gold_table(self.spark, f"{self[name].root}/build={build_id}", name)
        retained = {}
        if dates is None:
            table.overwrite(df)
        elif not dates:
            return
        else:
            table.append(df, regroup=False)
            existing = self[name].parts.items()
            retained = {
                part: old_id
                for part, old_id in existing
                if SNAPSHOT_DAY_PARTITIONING.value_of(part) not in dates
            }
        written = (
            table.partition_folders()
            if name in TIME_SERIES_TABLES
            else [_WHOLE_TABLE_KEY]
        )
        self._parts[name] = retained | dict.fromkeys(written, build_id)

    def publish(self) -> None:
        """Commit the build by writing its manifest. Fails if its number is already published."""
        manifest = json.dumps(
            {"number": self.number, "tables": self._parts}, sort_keys=True
        )
        create_file(
            self.spark, f"{self.folder}/published/{self.number:010}.json", manifest
        )

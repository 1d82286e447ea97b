"""Store the snapshot history and deduplicate rows collected by multiple clients.

A *reading* is the most recently loaded row for one channel or video at one snapshot. A channel has
one reading per snapshot regardless of how many clients list it. A window partition over a channel's
readings is therefore bounded by the number of snapshots and cannot become a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.clock import DAY, instant_of, truncate_to_period, utc_day
from watchlake.functions.parsing import might_match_timestamp
from watchlake.operators.keyed import first_per_key
from watchlake.operators.lineage import materialize
from watchlake.operators.sieve import BloomFilter, without_repeats
from watchlake.plans.silver.cleaning import (
    clean_channels,
    clean_videos,
    is_raw,
    with_snapshot_time,
)
from watchlake.sources import schemas
from watchlake.sources.lake import LOAD_ORDER
from watchlake.sources.table import SNAPSHOT_DAY_PARTITIONING, PartitionedTable


def filter_snapshot_rows(history: DataFrame) -> DataFrame:
    """Keep raw or cleaned rows with a snapshot time and add ``load_order`` (higher is later)."""
    load_order = (
        F.struct(*LOAD_ORDER) if "run_id" in history.columns else F.col("landing_id")
    )
    valid = with_snapshot_time(history).filter("ingested_at IS NOT NULL")
    return valid.withColumn("load_order", load_order)


def deduplicate_by_load_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the last loaded row per key and snapshot. Expects ``filter_snapshot_rows`` output."""
    return first_per_key(df, [*keys, "ingested_at"], [F.desc("load_order")])


def build_boundary_filter(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[str], Column]
) -> BloomFilter:
    """Build a Bloom filter for the rows at each key's ``F.min`` or ``F.max`` snapshot.

    Expects ``filter_snapshot_rows`` output. Boundaries are computed eagerly from only the keys and
    timestamps, which avoids sorting full rows.
    """
    boundaries = df.groupBy(*keys).agg(agg_func("ingested_at").alias("ingested_at"))
    return BloomFilter.of(boundaries, boundaries.columns)


def prefilter_to_boundary(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    """Keep all rows at each key's ``F.min`` or ``F.max`` snapshot, plus a few false positives.

    Expects ``filter_snapshot_rows`` output.
    """
    candidates, _ = build_boundary_filter(df, keys, agg_func).split(df)
    return candidates


def get_channel_readings(channels: DataFrame) -> DataFrame:
    """Return one cleaned row per channel and snapshot."""
    return deduplicate_by_load_order(
        clean_channels(filter_snapshot_rows(channels)), ["channel_id"]
    )


def get_video_readings(videos: DataFrame) -> DataFrame:
    """Return one cleaned row per video and snapshot."""
    keys = ["video_id", "ingested_at"]
    latest_first = [F.desc("load_order")]
    return without_repeats(
        clean_videos(filter_snapshot_rows(videos)), keys, latest_first
    )


def filter_to_snapshot(df: DataFrame, snapshot_ts: Column) -> DataFrame:
    """Filter to the snapshot at the constant ``snapshot_ts``, scanning as little as possible.

    Stored tables are pruned to that day's partition. Raw rows are prefiltered on the timestamp
    string before parsing, which lets Parquet skip entire row groups.
    """
    if SNAPSHOT_DAY_PARTITIONING.name in df.columns:
        # The partition column is always null in a table written without day partitions.
        day = F.col(SNAPSHOT_DAY_PARTITIONING.name)
        df = df.filter((day == utc_day(snapshot_ts)) | day.isNull())
    if is_raw(df, "ingested_at"):
        df = with_snapshot_time(
            df.filter(might_match_timestamp(F.col("ingested_at"), snapshot_ts))
        )
    return df.filter(F.col("ingested_at") == snapshot_ts)


def get_max_timestamp(df: DataFrame, column: str = "ingested_at") -> Column:
    """Eagerly compute a column's maximum timestamp as a literal, enabling predicate pushdown."""
    return instant_of(df.select(F.unix_micros(F.max(column))).first()[0])


def newest_snapshot(history: DataFrame) -> Column:
    """Return the latest snapshot time in raw or cleaned rows, parsing each distinct value once."""
    return get_max_timestamp(
        with_snapshot_time(history.select("ingested_at").distinct())
    )


def filter_to_latest_snapshot(history: DataFrame) -> DataFrame:
    """Filter raw or cleaned rows to the latest snapshot."""
    return filter_to_snapshot(history, newest_snapshot(history))


def landed_on_latest_day(raw: DataFrame) -> Column:
    """Build a predicate for the latest UTC landing date in ``raw``, which is computed eagerly."""
    day_start = truncate_to_period(get_max_timestamp(raw, "landed_at"), DAY)
    return F.col("landed_at") >= F.coalesce(day_start, instant_of(0))


def upsert_history(history: PartitionedTable, cleaned: DataFrame) -> None:
    """Upsert cleaned rows into a silver table, creating it if it does not exist."""
    history.upsert(_with_lineage_columns(cleaned))


def count_upsert_changes(history: PartitionedTable, cleaned: DataFrame) -> DataFrame:
    """Eagerly count the rows ``upsert_history`` would insert and replace, per snapshot.

    Reads only the date partitions touched by the incoming rows and compares only duplicate keys.
    """
    existing = history.read_dates(history.dates_of(cleaned))
    version = F.struct(*LOAD_ORDER)
    versions = _with_lineage_columns(cleaned).select(
        *history.keys, version.alias("new")
    )
    versions = versions.unionByName(
        existing.select(*history.keys, version.alias("old")), allowMissingColumns=True
    )
    duplicates, unique = BloomFilter.of_repeated(versions, history.keys).split(versions)
    latest_versions = duplicates.groupBy(*history.keys).agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )
    by_snapshot = latest_versions.unionByName(unique).groupBy("ingested_at")
    return materialize(
        by_snapshot.agg(
            F.count_if(F.col("old").isNull()).alias("inserted"),
            F.count_if(F.col("new") > F.col("old")).alias("replaced"),
        )
    )


def _with_lineage_columns(cleaned: DataFrame) -> DataFrame:
    """Add missing lineage columns, since imported rows have no run or landing file."""
    return schemas.add_missing_columns(cleaned, schemas.LINEAGE)

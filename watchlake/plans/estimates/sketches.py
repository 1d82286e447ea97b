"""Approximate distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.clock import utc_day
from watchlake.functions.metrics import video_engagement_rate

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# A channel is a heavy hitter if it has at least this share of all rows. With this many counters,
# of which the top half is read, the sketch error stays below the margin (also a share of all rows).
HEAVY_HITTER_SHARE = 0.005
HEAVY_HITTER_MARGIN = 0.0005
HEAVY_HITTER_COUNTERS = 10_000

# Merge the per-partition sketches in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256

_DISTINCT_COUNT_COLUMNS = {
    "client_count": "client_name",
    "channel_count": "channel_id",
    "video_count": "video_id",
    "snapshot_count": "ingested_at",
}


def estimate_history_counts(history: DataFrame) -> DataFrame:
    """Count rows and estimate distinct values per day, plus a grand total row with a null date.

    Expects video rows from ``filter_snapshot_rows``. The total is the union of the daily sketches,
    so the input is scanned once.
    """
    daily = history.groupBy(utc_day("ingested_at").alias("snapshot_date")).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(F.xxhash64(column), HLL_BITS).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    overall = daily.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
    )
    combined = daily.unionByName(overall, allowMissingColumns=True)
    return combined.withColumns(
        {name: F.hll_sketch_estimate(name) for name in _DISTINCT_COUNT_COLUMNS}
    )


def _approx_quantiles(
    column: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one aggregate expression per quantile, all computed from a single sketch."""
    estimates = F.percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_call_latency(calls: DataFrame) -> DataFrame:
    """Estimate median and tail latency per UTC day and endpoint from typed API call records."""
    return (
        calls.filter(F.col("called_at").isNotNull())
        .groupBy(utc_day("called_at").alias("call_date"), "endpoint")
        .agg(
            F.count("*").alias("calls"),
            F.max("duration_ms").alias("max_ms"),
            *_approx_quantiles(
                "duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
    )


def estimate_engagement_quartiles(readings: DataFrame) -> DataFrame:
    """Estimate engagement rate quartiles per snapshot, over videos with at least one view."""
    quartiles = {"q1_rate": 0.25, "median_rate": 0.5, "q3_rate": 0.75}
    return (
        readings.filter("view_count > 0")
        .groupBy("ingested_at")
        .agg(
            F.count("*").alias("videos"),
            *_approx_quantiles(video_engagement_rate(), quartiles),
        )
    )


def find_heavy_hitter_channels(df: DataFrame) -> DataFrame:
    """Find channels with at least ``HEAVY_HITTER_SHARE`` of the rows, within the error margin.

    Uses top-k sketches to avoid an exact count for every channel.
    """
    top_channels = F.expr(
        f"approx_top_k(channel_id, {HEAVY_HITTER_COUNTERS // 2}, {HEAVY_HITTER_COUNTERS})"
    )
    return (
        df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(top_channels.alias("leaders"))
        .select(F.inline("leaders").alias("channel_id", "row_count"))
        .groupBy("channel_id")
        .agg(F.sum("row_count").alias("estimated_rows"))
        .withColumn("total_rows", df.agg(F.count("*")).scalar())
        .filter(
            F.col("estimated_rows")
            >= (HEAVY_HITTER_SHARE - HEAVY_HITTER_MARGIN) * F.col("total_rows")
        )
    )

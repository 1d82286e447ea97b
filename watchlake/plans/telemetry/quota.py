"""API quota estimates for the current watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.keyed import join_lookup
from watchlake.operators.lineage import materialize
from watchlake.plans.bronze.responses import IDS_PER_REQUEST
from watchlake.plans.silver.history import (
    filter_to_latest_snapshot,
    get_channel_readings,
)

RUNS_PER_DAY = 6


def estimate_daily_calls(
    history: DataFrame, runs_per_day: int = RUNS_PER_DAY
) -> DataFrame:
    """Estimate each client's daily API calls and its share of the total.

    Uses the watchlists as listed in the latest snapshot. ``pooled_calls_per_day`` is the client's
    allocation if each shared channel were fetched only once.
    """
    latest_snapshot = materialize(filter_to_latest_snapshot(history))
    # One call for the channel, plus one per playlist page and per video batch (at most two each).
    calls_per_run = (
        F.when(F.coalesce("uploads_playlist_id", F.lit("")) == "", 1)
        .when(F.col("video_count") <= 0, 2)
        .when(F.col("video_count") <= IDS_PER_REQUEST, 3)
        .otherwise(5)
    )
    listings = latest_snapshot.select("client_name", "channel_id").distinct()
    channel_costs = (
        get_channel_readings(latest_snapshot)
        .select("channel_id", (calls_per_run * runs_per_day).alias("calls"))
        .join(
            listings.groupBy("channel_id").agg(F.count("*").alias("clients")),
            "channel_id",
        )
    )
    by_client = join_lookup(listings, channel_costs, ["channel_id"], "inner").groupBy(
        "client_name"
    )
    total_calls = channel_costs.agg(F.sum(F.col("calls") * F.col("clients"))).scalar()
    return by_client.agg(
        F.count("*").alias("channels"),
        F.count_if(F.col("clients") > 1).alias("shared_channels"),
        F.sum("calls").alias("calls_per_day"),
        F.sum(F.col("calls") / F.col("clients")).alias("pooled_calls_per_day"),
    ).withColumn("quota_share", F.col("calls_per_day") / total_calls)

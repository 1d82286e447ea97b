"""Channel growth metrics and change history.

``history`` holds raw or cleaned rows; ``readings`` holds one cleaned row per channel and snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.clock import DAY, micros_between, add_micros, utc_day
from watchlake.functions.metrics import safe_difference
from watchlake.operators.keyed import first_per_key, join_lookup, estimate_lookup_bytes
from watchlake.operators.ordered import with_sequence
from watchlake.plans.gold.series import channel_time_window
from watchlake.plans.silver.cleaning import clean_channels, with_snapshot_time
from watchlake.plans.silver.history import filter_snapshot_rows

FORECAST_DAYS = 30


def compute_daily_growth(history: DataFrame) -> DataFrame:
    """Return each channel's last counts per UTC day, with deltas from its previous observed day."""
    latest_per_day = first_per_key(
        filter_snapshot_rows(history).withColumn(
            "snapshot_date", utc_day("ingested_at")
        ),
        ["channel_id", "snapshot_date"],
        [F.desc("ingested_at"), F.desc("load_order")],
    )
    daily_readings = clean_channels(latest_per_day)
    daily_columns = ("snapshot_date", "subscriber_count", "view_count", "video_count")
    days_apart = F.datediff("snapshot_date", "before.snapshot_date").cast("bigint")
    delta_subscribers = safe_difference("subscriber_count", "before.subscriber_count")
    return daily_readings.withColumn(
        "before", F.lag(F.struct(*daily_columns)).over(channel_time_window())
    ).select(
        "channel_id",
        *daily_columns,
        days_apart.alias("days_apart"),
        delta_subscribers.alias("delta_subscribers"),
        safe_difference("view_count", "before.view_count").alias("delta_views"),
        safe_difference("video_count", "before.video_count").alias("delta_videos"),
        (F.try_divide(delta_subscribers, "before.subscriber_count") / days_apart).alias(
            "daily_growth_rate"
        ),
    )


def compute_gain_frequency(readings: DataFrame) -> DataFrame:
    """Compute each channel's subscriber gain frequency and rate, ignoring hidden (null) counts."""
    subscribers = F.col("subscriber_count")
    prev_subscribers = F.col("before")
    net_gain = safe_difference(
        F.max_by(subscribers, "ingested_at"), F.min_by(subscribers, "ingested_at")
    )
    elapsed_days = micros_between(F.min("ingested_at"), F.max("ingested_at")) / DAY
    return (
        readings.filter(subscribers.isNotNull())
        .withColumn("before", F.lag(subscribers).over(channel_time_window()))
        .groupBy("channel_id")
        .agg(
            F.count(prev_subscribers).alias("intervals"),
            F.count_if(subscribers > prev_subscribers).alias("gain_intervals"),
            F.count_if(subscribers < prev_subscribers).alias("loss_intervals"),
            net_gain.alias("net_gain"),
            F.try_divide(net_gain, elapsed_days).alias("subscribers_per_day"),
            F.max(F.when(subscribers > prev_subscribers, F.col("ingested_at"))).alias(
                "last_gain_at"
            ),
        )
        .filter("intervals > 0")
    )


def fit_linear_trend(readings: DataFrame, metric: str) -> DataFrame:
    """Fit a least-squares line to the non-null values of ``metric`` for each channel.

    Returns the number of ``readings``, the latest timestamp ``last_at`` and value ``last``, the
    slope ``per_day``, and the ``fitted`` value at ``last_at``. With only one reading, the slope
    and fitted value are null.
    """
    # Use the latest reading as the origin to preserve precision and make a flat series exactly 0.
    latest_reading = F.max(F.struct("ingested_at", metric)).over(
        Window.partitionBy("channel_id")
    )
    last_at = F.col("newest.ingested_at")
    last_value = F.col("newest")[metric]
    x = micros_between(last_at, "ingested_at") / DAY
    y = F.coalesce(
        safe_difference(metric, last_value), F.col(metric).cast("double") - last_value
    )
    return (
        readings.filter(F.col(metric).isNotNull())
        .withColumn("newest", latest_reading)
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("readings"),
            F.max(last_at).alias("last_at"),
            F.max(last_value).alias("last"),
            F.regr_slope(y, x).alias("per_day"),
            (F.max(last_value) + F.regr_intercept(y, x)).alias("fitted"),
        )
    )


def forecast_subscribers(
    readings: DataFrame, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Extrapolate each channel's subscriber trend to ``horizon_days`` after its latest reading."""
    forecast = F.greatest(F.col("fitted") + F.col("per_day") * horizon_days, F.lit(0.0))
    trend = fit_linear_trend(readings, "subscriber_count").filter("readings > 1")
    return trend.select(
        "channel_id",
        "readings",
        F.col("per_day").alias("subscribers_per_day"),
        add_micros("last_at", horizon_days * DAY).alias("forecast_at"),
        forecast.alias("forecast_subscribers"),
    )


def build_attribute_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each channel's title and country."""
    window = channel_time_window()
    attributes = F.struct("channel_title", "channel_country")
    valid_to = F.lead("ingested_at").over(window)
    return (
        readings.withColumn(
            "unchanged", attributes.eqNullSafe(F.lag(attributes).over(window))
        )
        .filter(~F.col("unchanged"))
        .select(
            "channel_id",
            F.row_number().over(window).cast("bigint").alias("version_no"),
            "channel_title",
            "channel_country",
            F.col("ingested_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def find_snapshot_gaps(history: DataFrame) -> DataFrame:
    """Find the ranges of snapshots each channel is missing from after its first appearance.

    Snapshots are numbered sequentially and gaps are detected as jumps in a channel's sequence,
    which avoids generating a row for every missing snapshot.
    """
    raw_timestamps = history.select("ingested_at").distinct()
    snapshot_times = with_snapshot_time(raw_timestamps).dropna().distinct()
    snapshot_index = with_sequence(
        snapshot_times, ["ingested_at"], "number", total="snapshots"
    )
    index_bytes = snapshot_index.select(estimate_lookup_bytes()).first()[0]
    channel_snapshots = (
        filter_snapshot_rows(history).select("channel_id", "ingested_at").distinct()
    )
    window = channel_time_window()
    gaps = (
        join_lookup(
            channel_snapshots, snapshot_index, ["ingested_at"], "inner", index_bytes
        )
        .select(
            "channel_id",
            (F.col("number") + 1).alias("first_missed"),
            F.coalesce(F.lead("number").over(window) - 1, "snapshots").alias(
                "last_missed"
            ),
            F.col("ingested_at").alias("last_seen_at"),
            F.lead("ingested_at").over(window).alias("back_at"),
        )
        .filter("first_missed <= last_missed")
    )
    for boundary in ("first_missed", "last_missed"):
        boundary_times = snapshot_index.selectExpr(
            f"number AS {boundary}", f"ingested_at AS {boundary}_at"
        )
        gaps = join_lookup(gaps, boundary_times, [boundary], "inner", index_bytes)
    return gaps.selectExpr(
        "channel_id",
        "first_missed_at",
        "last_missed_at",
        "last_missed - first_missed + 1 AS missed_snapshots",
        "last_seen_at",
        "back_at",
    )

"""Analytics job: growth, monetization, theme and market analyses of a lake's historical data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.jobs.monitor import monitored_lake
from watchlake.operators.keyed import first_per_key
from watchlake.operators.lineage import materialize
from watchlake.plans.estimates.sketches import estimate_engagement_quartiles
from watchlake.plans.gold.folder import GoldValidationError
from watchlake.plans.network import graph
from watchlake.plans.silver.history import get_channel_readings, get_video_readings
from watchlake.plans.trends import growth, monetization, rivalry, videos
from watchlake.session import run_concurrently
from watchlake.sources.inputs import read_optional_input
from watchlake.sources.lake import Lake
from watchlake.sources.table import Table

# Columns to include in the summary from each analysis that has one row per channel.
_SUMMARY_COLUMNS = {
    "subscriber_gain_frequency": ("gain_intervals", "subscribers_per_day"),
    "monetization_projection": ("days_to_entry", "monthly_revenue_cents"),
    "subscriber_forecast": ("forecast_subscribers",),
    "competitor_groups": ("group_id",),
}


def analytics_refresh(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the tables in a lake's ``analytics`` folder and return a per-channel summary.

    If ``lake_dir`` is omitted, the monitor job first populates a lake from ``input_dir``. Otherwise
    only themes and earnings are read from ``input_dir``.
    """
    themes_df = read_optional_input(spark, input_dir, "channel_themes")
    earnings_df = read_optional_input(spark, input_dir, "channel_earnings")
    return refresh_analyses(
        monitored_lake(spark, input_dir, lake_dir), themes_df, earnings_df
    )


def refresh_analyses(
    lake: Lake, themes_df: DataFrame, earnings_df: DataFrame
) -> DataFrame:
    """Write the eight analytics tables from silver and gold without modifying either layer."""
    gold = lake.build()
    if not gold.number:
        raise GoldValidationError(lake.gold_dir, "no_folder")
    channels_df = lake.silver_channels.scan()
    videos_df = lake.silver_videos.scan()
    reading_columns = ("channel_id", "ingested_at", "subscriber_count", "view_count")
    readings_df = materialize(
        get_channel_readings(channels_df).select(*reading_columns)
    )
    latest_videos_df = videos.get_latest_video_readings(videos_df)
    analyses = {
        "daily_channel_growth": lambda: growth.compute_daily_growth(channels_df),
        "subscriber_gain_frequency": lambda: growth.compute_gain_frequency(readings_df),
        "monetization_projection": lambda: monetization.project_monetization(
            readings_df, latest_videos_df, earnings_df
        ),
        "subscriber_forecast": lambda: growth.forecast_subscribers(readings_df),
        "theme_top_five": lambda: rivalry.get_top_channels_by_theme(
            channels_df, themes_df
        ),
        "trending_videos": lambda: videos.find_trending_videos(
            gold["fact_video_stats"].read()
        ),
        "competitor_groups": lambda: graph.group_channels_into_markets(
            graph.get_listings(channels_df)
        ),
        "approx_engagement_quartiles": lambda: estimate_engagement_quartiles(
            get_video_readings(videos_df)
        ),
    }
    write_tasks = [
        partial(_write_analysis, lake, name, analysis)
        for name, analysis in analyses.items()
    ]
    output_dfs = dict(
        zip(analyses, run_concurrently(lake.spark, *write_tasks), strict=True)
    )

    daily_growth_df = output_dfs["daily_channel_growth"]
    top_channels_df = output_dfs["theme_top_five"]
    latest_growth_df = first_per_key(
        daily_growth_df, ["channel_id"], [F.desc("snapshot_date")]
    )
    summary_dfs = [
        gold["dim_channel"].read().select("channel_id", "channel_title"),
        latest_growth_df.select(
            "channel_id", "snapshot_date", "delta_subscribers", "delta_views"
        ),
        *(
            output_dfs[name].select("channel_id", *columns)
            for name, columns in _SUMMARY_COLUMNS.items()
        ),
        top_channels_df.groupBy("channel_id").agg(
            F.min("position").alias("theme_position")
        ),
    ]
    return reduce(lambda acc, df: acc.join(df, "channel_id", "left"), summary_dfs)


def _write_analysis(
    lake: Lake, name: str, analysis: Callable[[], DataFrame]
) -> DataFrame:
    df = analysis()
    table = Table(lake.spark, f"{lake.root}/analytics/{name}", df.schema.toNullable())
    table.overwrite(df)
    return table.read()

"""Standalone queries for each dashboard view.

Views are served from the gold tables in ``lake_dir`` or, if no lake is given, computed from the
history in the input folder. ``client`` filters a view by exact client name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.operators.lineage import materialize
from watchlake.plans.dashboard import watchlist_views
from watchlake.plans.dashboard.watchlist_views import GoldSource
from watchlake.plans.gold.queries import open_gold
from watchlake.sources.inputs import read_input_table

__all__ = [
    "channel_snapshot_view",
    "client_picker",
    "default_comparison",
    "kpi_cards",
    "leaderboard_report",
    "quick_reading",
    "quick_reading_notes",
    "ranking_summary",
]


def read_selections(
    spark: SparkSession, input_dir: str, client: str | None = None
) -> DataFrame:
    """Read the saved dashboard selections, optionally filtered to one client."""
    selections = read_input_table(spark, input_dir, "dashboard_selections")
    return (
        selections
        if client is None
        else selections.filter(F.col("client_name") == client)
    )


def _filter_by_client(
    view: DataFrame, gold: GoldSource, client: str | None
) -> DataFrame:
    if client is None:
        return view
    client_row = gold.dim_client.filter(F.col("client_name") == client).first()
    return view.filter(F.col("client_id") == (client_row and client_row.client_id))


def channel_snapshot_view(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    client: str | None = None,
) -> DataFrame:
    """Return each current channel's attributes and changes since the previous snapshot."""
    gold = open_gold(spark, input_dir, lake_dir)
    return _filter_by_client(watchlist_views.build_snapshot_view(gold), gold, client)


def client_picker(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    client: str | None = None,
) -> DataFrame:
    """Return the selectable clients, each with its default highlighted channel."""
    gold = open_gold(spark, input_dir, lake_dir, videos=False)
    return _filter_by_client(watchlist_views.get_client_options(gold), gold, client)


def default_comparison(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    client: str | None = None,
) -> DataFrame:
    """Return up to five default comparison channels for each current channel."""
    gold = open_gold(spark, input_dir, lake_dir, videos=False)
    return watchlist_views.build_default_comparisons(
        _filter_by_client(gold.current_channels, gold, client)
    )


def leaderboard_report(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    client: str | None = None,
) -> DataFrame:
    """Return each client's leaderboard, with labels for rank movement and top-five status."""
    return watchlist_views.build_leaderboard(
        channel_snapshot_view(spark, input_dir, lake_dir, client)
    )


def kpi_cards(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    client: str | None = None,
) -> DataFrame:
    """Return each current channel's KPIs and their deltas, formatted for display."""
    gold = open_gold(spark, input_dir, lake_dir)
    view = _filter_by_client(watchlist_views.build_snapshot_view(gold), gold, client)
    return watchlist_views.build_kpi_cards(view, gold.current_channels)


def quick_reading(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    client: str | None = None,
) -> DataFrame:
    """Return each channel's gap to its watchlist leader and its engagement versus the median."""
    gold = open_gold(spark, input_dir, lake_dir)
    return watchlist_views.compute_standings(
        _filter_by_client(gold.mart_channel_snapshot, gold, client)
    )


def quick_reading_notes(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    client: str | None = None,
) -> DataFrame:
    """Format the ``quick_reading`` results as sentences."""
    return watchlist_views.format_standing_notes(
        quick_reading(spark, input_dir, lake_dir, client)
    )


def ranking_summary(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    client: str | None = None,
) -> DataFrame:
    """Return the current ranking in order, with the top five starred and the snapshot count."""
    gold = open_gold(spark, input_dir, lake_dir)
    return _filter_by_client(watchlist_views.build_ranking_summary(gold), gold, client)

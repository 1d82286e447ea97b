"""Serving-layer jobs: dashboard views and tables, and reports for one or all clients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.functions import display
from watchlake.jobs.monitor import monitored_lake
from watchlake.operators.keyed import join_lookup
from watchlake.operators.lineage import materialize
from watchlake.plans.dashboard import selection_views, watchlist_views
from watchlake.plans.dashboard.headings import LAYOUTS, unpivot_to_cells
from watchlake.plans.dashboard.queries import read_selections
from watchlake.plans.gold.folder import GoldFolder
from watchlake.plans.gold.queries import build_full_star_schema, open_gold
from watchlake.plans.gold.store import write_gold
from watchlake.plans.telemetry import health
from watchlake.plans.telemetry.queries import (
    last_run_errors,
    read_calls,
    read_runs,
    run_history,
)
from watchlake.session import run_concurrently
from watchlake.sources.lake import Lake
from watchlake.sources.schemas import DASHBOARD_SELECTIONS, add_missing_columns
from watchlake.sources.table import Table

_SORT_COLUMNS = ("metric", "ingested_at", "position", "rank", "row_no")

# Views that override the default sort order with a single descending column.
_DESCENDING_COLUMN_BY_VIEW = {
    "latest_videos_view": "view_count",
    "last_run_errors": "called_at",
}


def dashboard_refresh(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the views for an input folder's saved selections and return the page headers.

    Gold is read from the lake, or first built from the history in ``input_dir`` if ``lake_dir`` is
    omitted. The operations page combines the lake's runs with those logged in ``input_dir``.
    """
    lake = Lake(spark, lake_dir)
    if lake_dir is None:
        write_gold(lake, build_full_star_schema(spark, input_dir))
    runs_df, calls_df = (
        reader(spark, input_dir, lake_dir) for reader in (read_runs, read_calls)
    )
    return refresh_views(lake, read_selections(spark, input_dir), runs_df, calls_df)


def client_lake_report(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    client: str | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Report on each saved selection's channels from the gold layer and write the client picker.

    If ``lake_dir`` is omitted, the monitor job first populates a lake from ``input_dir``. ``client``
    filters the selections; also passing ``channels`` replaces them with one selection with ID 0.
    """
    if channels is None:
        selections_df = read_selections(spark, input_dir, client)
    elif client is None:
        raise ValueError("channels can only be chosen for a client")
    else:
        channel_ids = F.lit([*channels]).cast("array<string>")
        selection_columns = {"client_name": F.lit(client), "channel_ids": channel_ids}
        ad_hoc_selection_df = (
            spark.range(1).toDF("selection_id").withColumns(selection_columns)
        )
        selections_df = add_missing_columns(ad_hoc_selection_df, DASHBOARD_SELECTIONS)
    lake = monitored_lake(spark, input_dir, lake_dir)
    gold = GoldFolder(spark, lake.gold_dir)
    _write_view(lake, "client_picker", _build_picker_view(gold))
    selection_channels_df = materialize(selection_views.resolve(selections_df, gold))
    return selection_views.member_report(selection_channels_df, gold)


def presentation_tables(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the four dashboard tables with display headings and order, and return them unpivoted."""
    lake = Lake(spark, lake_dir)
    gold = open_gold(spark, input_dir, lake_dir)

    def get_latest_videos() -> DataFrame:
        selection_channels_df = materialize(
            selection_views.resolve(read_selections(spark, input_dir), gold)
        )
        return selection_views.SelectedVideos(selection_channels_df, gold).latest()

    view_builders = {
        "ranking": lambda: watchlist_views.build_leaderboard(
            watchlist_views.build_snapshot_view(gold)
        ),
        "videos": get_latest_videos,
        "runs": partial(run_history, spark, input_dir, lake_dir),
        "errors": partial(last_run_errors, spark, input_dir, lake_dir),
    }

    def write_table(name: str) -> DataFrame:
        return _write_view(
            lake, f"tables/{name}", LAYOUTS[name].present(view_builders[name]())
        )

    output_dfs = run_concurrently(
        spark, *(partial(write_table, name) for name in view_builders)
    )
    return unpivot_to_cells(dict(zip(view_builders, output_dfs, strict=True)))


def refresh_views(
    lake: Lake, selections_df: DataFrame, runs_df: DataFrame, calls_df: DataFrame
) -> DataFrame:
    """Write all views to the lake's ``dashboard`` folder and return the page headers.

    If gold fails validation, ``GoldValidationError`` is raised only after the operations page has
    been written, because that page is needed to diagnose the failure.
    """
    operations_views = {
        "run_health": health.get_latest_state(runs_df),
        "run_history": health.get_recent_runs(runs_df),
        "last_run_errors": health.get_latest_run_errors(runs_df, calls_df),
    }
    headers_df, _ = run_concurrently(
        lake.spark,
        lambda: _write_channel_pages(lake, selections_df),
        lambda: _write_views(lake, operations_views),
    )
    return headers_df


def _write_channel_pages(lake: Lake, selections_df: DataFrame) -> DataFrame:
    gold = GoldFolder(lake.spark, lake.gold_dir)
    snapshot_df = gold.mart_channel_snapshot
    base_views = {
        "client_picker": _build_picker_view(gold),
        "selection_channels": selection_views.resolve(selections_df, gold),
        "channel_snapshot_view": watchlist_views.build_snapshot_view(gold),
        "quick_reading": watchlist_views.compute_standings(snapshot_df),
    }
    output_dfs = _write_views(lake, base_views)
    selection_channels_df = output_dfs["selection_channels"]
    snapshot_view_df = output_dfs["channel_snapshot_view"]
    selected_videos = selection_views.SelectedVideos(selection_channels_df, gold)
    detail_views = {
        "kpi_cards": watchlist_views.build_kpi_cards(snapshot_view_df, snapshot_df),
        "leaderboard_report": watchlist_views.build_leaderboard(snapshot_view_df),
        "metric_rankings": selection_views.rankings(selection_channels_df, snapshot_df),
        "size_vs_engagement": selection_views.scatter_points(
            selection_channels_df, snapshot_df
        ),
        "channel_history_view": selection_views.history(selection_channels_df, gold),
        "latest_videos_view": selected_videos.latest(),
        "top_videos": selected_videos.most_viewed(),
    }
    output_dfs |= _write_views(lake, detail_views)
    return _write_view(
        lake, "page_headers", _build_page_headers(selections_df, gold, output_dfs)
    )


def _build_picker_view(gold: GoldFolder) -> DataFrame:
    """Range-partition the client options by ID. IDs follow name order, so the output files do too."""
    return watchlist_views.get_client_options(gold).repartitionByRange("client_id")


def _build_page_headers(
    selections_df: DataFrame, gold: GoldFolder, output_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one header row per selection. Counts come from the written views for consistency."""
    watchlist_stats_df = gold.mart_channel_snapshot.groupBy("client_id").agg(
        F.count("*").alias("channel_count"),
        display.time_text(F.max("ingested_at"), display.MINUTE_PATTERN).alias(
            "snapshot_text"
        ),
    )
    grouped_channels, grouped_history, grouped_videos = (
        output_dfs[name].groupBy("selection_id")
        for name in ("selection_channels", "channel_history_view", "latest_videos_view")
    )
    selection_stats_df = (
        grouped_channels.agg(
            F.max_by("channel_id", "is_highlight").alias("highlight_channel_id"),
            F.count("*").alias("compared_channels"),
        )
        .join(
            grouped_history.agg(
                F.count_distinct("ingested_at").alias("history_snapshots")
            ),
            "selection_id",
            "left",
        )
        .join(
            grouped_videos.agg(F.count("*").alias("video_rows")), "selection_id", "left"
        )
        .fillna(0, ["history_snapshots", "video_rows"])
    )
    status = (
        F.when(F.col("client_id").isNull(), "unknown_client")
        .when(F.col("channel_count").isNull(), "no_snapshot")
        .otherwise("ok")
    )
    clients_df = gold.dim_client.join(watchlist_stats_df, "client_id", "left")
    return (
        join_lookup(
            selections_df.select("selection_id", "client_name"),
            clients_df,
            ["client_name"],
        )
        .join(selection_stats_df, "selection_id", "left")
        .select(
            "selection_id",
            "client_name",
            status.alias("status"),
            *watchlist_stats_df.columns[1:],
            *selection_stats_df.columns[1:],
        )
    )


def _write_views(lake: Lake, views: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    write_tasks = [partial(_write_view, lake, name, df) for name, df in views.items()]
    return dict(zip(views, run_concurrently(lake.spark, *write_tasks), strict=True))


def _write_view(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    table = Table(lake.spark, f"{lake.root}/dashboard/{name}", rows.schema.toNullable())
    # Pages filter on the first column (selection or client). Sorting enables row group skipping.
    sort_order = [
        F.asc_nulls_last(column) for column in _SORT_COLUMNS if column in rows.columns
    ]
    if name in _DESCENDING_COLUMN_BY_VIEW:
        sort_order = [F.desc_nulls_last(_DESCENDING_COLUMN_BY_VIEW[name])]
    table.overwrite(rows.sortWithinPartitions(rows.columns[0], *sort_order))
    return table.read()

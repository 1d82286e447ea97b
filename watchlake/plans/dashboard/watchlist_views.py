"""Dashboard views of each client's current watchlist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions import display
from watchlake.operators.keyed import join_lookup, top_per_key
from watchlake.operators.ordered import with_middle_value
from watchlake.plans.gold.folder import GoldFolder
from watchlake.plans.gold.star import StarSchema

GoldSource = StarSchema | GoldFolder

COMPARISON_SIZE = 5

# Display labels for the leaderboard.
OWNER_MARKER = " · seu canal"
MOVEMENT_LABELS = {
    "subiu": "↑ Subiu",
    "desceu": "↓ Desceu",
    "estavel": "→ Estável",
    "novo": "● Novo",
}
TOP_FIVE_CAPTIONS = {
    "entrou": "Entrou",
    "saiu": "Saiu",
    "permaneceu": "Permaneceu",
    "fora": "Fora",
    "novo": "Novo",
}

# Templates for the notes shown below the leaderboard.
LEADER_NOTE = "O canal selecionado lidera a watchlist em inscritos."
GAP_NOTE = "A distância para %s, líder em inscritos, é de %s."
ENGAGEMENT_NOTE = "O engajamento está %s da mediana da watchlist (%s)."

_CHANNEL_ATTRIBUTE_COLUMNS = (
    "channel_handle",
    "channel_country",
    "channel_published_at",
)
_CHANGE_COLUMNS = (
    "delta_subscribers",
    "delta_views",
    "rank_delta",
    "movement",
    "status_top5",
)


def build_snapshot_view(gold: GoldSource) -> DataFrame:
    """Enrich the current snapshot with first-seen attributes and changes since the previous one."""
    snapshot = gold.mart_channel_snapshot
    join_keys = ["client_id", "channel_id", "ingested_at"]
    return (
        snapshot.join(
            gold.dim_channel.select("channel_id", *_CHANNEL_ATTRIBUTE_COLUMNS),
            "channel_id",
            "left",
        )
        .join(
            gold.current_growth.select(*join_keys, *_CHANGE_COLUMNS), join_keys, "left"
        )
        .select(*snapshot.columns, *_CHANNEL_ATTRIBUTE_COLUMNS, *_CHANGE_COLUMNS)
    )


def get_client_options(gold: GoldSource) -> DataFrame:
    """Return each client with its channel count and default highlighted channel.

    The default is the best-ranked channel the client owns, falling back to the best-ranked channel
    on its watchlist.
    """
    sort_key = F.struct(
        ~F.col("is_owner").eqNullSafe(True), F.isnull("rank"), "rank", "channel_id"
    )
    defaults = gold.current_channels.groupBy("client_id").agg(
        F.count("*").alias("channel_count"),
        F.min_by(F.struct("channel_id", "channel_title", "is_owner"), sort_key).alias(
            "choice"
        ),
    )
    return gold.dim_client.join(defaults, "client_id", "left").select(
        *gold.dim_client.columns,
        F.coalesce("channel_count", F.lit(0)).alias("channel_count"),
        F.col("choice.channel_id").alias("default_channel_id"),
        F.col("choice.channel_title").alias("default_channel_title"),
        F.col("choice.is_owner").alias("default_is_owner"),
    )


def get_top_channels(current_channels: DataFrame) -> DataFrame:
    """Collect each client's top five channel ids and ranks into ``leaders``, in rank order."""
    rank_order = [F.asc_nulls_last("rank"), "channel_id"]
    top_channels = top_per_key(
        current_channels, ["client_id"], rank_order, COMPARISON_SIZE
    )
    ranked_entry = F.struct("position", F.struct("channel_id", "rank").alias("channel"))
    leaders = F.sort_array(F.collect_list(ranked_entry))["channel"]
    return top_channels.groupBy("client_id").agg(leaders.alias("leaders"))


def ensure_highlight_included(highlight: Column, members: Column, size: int) -> Column:
    """Return ``members``, prepending ``highlight`` and truncating to ``size`` if it is missing."""
    prepended = F.slice(F.concat(F.array(highlight), members), 1, size)
    return F.when(F.array_contains(members, highlight), members).otherwise(prepended)


def build_default_comparisons(current_channels: DataFrame) -> DataFrame:
    """Build the default comparison set (up to five channels) for each possible highlight."""
    members = ensure_highlight_included(
        F.struct("channel_id", "rank"), F.col("leaders"), COMPARISON_SIZE
    )
    return (
        join_lookup(
            current_channels, get_top_channels(current_channels), ["client_id"], "inner"
        )
        .select(
            "client_id", "channel_id", F.posexplode(members).alias("index", "member")
        )
        .selectExpr(
            "client_id",
            "channel_id AS highlight_channel_id",
            "index + 1L AS position",
            "member.*",
        )
    )


def build_leaderboard(snapshot_view: DataFrame) -> DataFrame:
    """Build the leaderboard from a snapshot view, adding the owner marker and status labels."""
    owner_marker = F.when(F.col("is_owner"), OWNER_MARKER).otherwise("")
    movement_label = display.map_status_label(F.col("movement"), MOVEMENT_LABELS)
    top_five_label = display.map_status_label(F.col("status_top5"), TOP_FIVE_CAPTIONS)
    return snapshot_view.select(
        "client_id",
        "channel_id",
        "rank",
        F.concat("channel_title", owner_marker).alias("channel_label"),
        "subscriber_count",
        "delta_subscribers",
        "delta_views",
        display.fill_null_with_dash(movement_label).alias("movement_label"),
        display.fill_null_with_dash(top_five_label).alias("top5_label"),
        "engagement_rate",
        "videos_per_week",
    )


def build_kpi_cards(snapshot_view: DataFrame, current_channels: DataFrame) -> DataFrame:
    """Format the five KPIs of each channel in a snapshot view as display text."""
    watchlist_sizes = current_channels.groupBy("client_id").agg(
        F.count("*").alias("list_size")
    )
    position_text = F.concat(F.lit("#"), "rank", F.lit(" de "), "list_size")
    return join_lookup(snapshot_view, watchlist_sizes, ["client_id"]).select(
        "client_id",
        "channel_id",
        display.compact_text(F.col("subscriber_count")).alias("subscribers_text"),
        display.signed_text(F.col("delta_subscribers")).alias("subscribers_delta_text"),
        display.compact_text(F.col("view_count")).alias("views_text"),
        display.signed_text(F.col("delta_views")).alias("views_delta_text"),
        display.fill_null_with_dash(position_text).alias("position_text"),
        display.signed_text(F.col("rank_delta")).alias("rank_delta_text"),
        display.percent_text(F.col("engagement_rate")).alias("engagement_text"),
        display.format_one_decimal(F.col("videos_per_week"), "/sem").alias(
            "cadence_text"
        ),
    )


def compute_standings(snapshot: DataFrame) -> DataFrame:
    """Compare each channel with its watchlist's subscriber leader and median engagement rate."""
    snapshot = with_middle_value(
        snapshot, ["client_id"], "engagement_rate", "middle_rate"
    )
    ranked_channel = F.when(
        F.col("rank").isNotNull(),
        F.struct("rank", "channel_id", "channel_title", "subscriber_count"),
    )
    watchlist_stats = snapshot.groupBy("client_id").agg(
        F.min(ranked_channel).alias("leader"),
        F.avg("middle_rate").alias("engagement_median"),
    )
    at_or_above_median = F.col("engagement_rate") >= F.col("engagement_median")
    engagement_position = F.when(at_or_above_median, "acima").when(
        ~at_or_above_median, "abaixo"
    )
    return join_lookup(snapshot, watchlist_stats, ["client_id"]).select(
        "client_id",
        "channel_id",
        F.col("leader.channel_id").alias("leader_channel_id"),
        F.col("leader.channel_title").alias("leader_title"),
        F.col("channel_id").eqNullSafe(F.col("leader.channel_id")).alias("is_leader"),
        F.try_subtract("leader.subscriber_count", "subscriber_count").alias(
            "subscriber_gap"
        ),
        "engagement_median",
        engagement_position.alias("engagement_position"),
    )


def format_standing_notes(standings: DataFrame) -> DataFrame:
    """Format ``compute_standings`` output as two notes per channel, null where data is missing."""
    gap = F.col("subscriber_gap")
    leader_name = F.coalesce("leader_title", "leader_channel_id")
    gap_note = F.format_string(GAP_NOTE, leader_name, display.compact_text(gap))
    size_note = F.when(F.col("is_leader"), LEADER_NOTE).when(gap.isNotNull(), gap_note)
    median_text = display.percent_text(F.col("engagement_median"))
    engagement_note = F.format_string(
        ENGAGEMENT_NOTE, "engagement_position", median_text
    )
    return standings.select(
        "client_id",
        "channel_id",
        size_note.alias("size_note"),
        F.when(F.col("engagement_position").isNotNull(), engagement_note).alias(
            "engagement_note"
        ),
    )


def build_ranking_summary(gold: GoldSource) -> DataFrame:
    """Build the run report's current ranking, with top-five markers and the snapshot count."""
    snapshot_count = gold.fact_channel_stats.agg(
        F.count_distinct("ingested_at")
    ).scalar()
    return gold.mart_channel_snapshot.select(
        "client_id",
        "channel_id",
        "rank",
        F.when(F.col("is_top5"), "*").otherwise("").alias("top5_mark"),
        "channel_title",
        "subscriber_count",
        "engagement_rate",
        "videos_per_week",
        "is_owner",
        snapshot_count.alias("history_snapshots"),
    ).orderBy("client_id", F.asc_nulls_last("rank"), "channel_id")

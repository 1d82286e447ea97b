"""Channel rankings and head-to-head comparisons within a watchlist or theme."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.metrics import TOP_RANKS, safe_difference, top_five_status
from watchlake.functions.parsing import handle_slug
from watchlake.operators.crossings import find_crossing_pairs
from watchlake.operators.keyed import KeySet, join_lookup, top_per_key
from watchlake.operators.lineage import materialize
from watchlake.plans.gold.series import channel_time_window, with_rank
from watchlake.plans.silver.cleaning import clean_channels
from watchlake.plans.silver.history import (
    filter_to_latest_snapshot,
    get_channel_readings,
    filter_snapshot_rows,
    deduplicate_by_load_order,
)

LISTING_KEY = ["client_name", "channel_id"]

# A client with at most this many own channels, or rivals, has at most this many pairs per channel.
_SMALL_CHANNEL_COUNT = 4


def find_top_five_streaks(facts: DataFrame) -> DataFrame:
    """Find each channel's streaks in its watchlist's top five, ignoring missed snapshots."""
    is_top_five = F.col("is_top5").eqNullSafe(True)
    # Gaps and islands: a streak and the row ending it share a count of preceding non-top-five rows.
    preceding_window = channel_time_window().rowsBetween(Window.unboundedPreceding, -1)
    top_five_at = F.when(is_top_five, F.col("ingested_at"))
    return (
        facts.withColumn("spell", F.count_if(~is_top_five).over(preceding_window))
        .groupBy("client_id", "channel_id", "spell")
        .agg(
            F.min(top_five_at).alias("entered_at"),
            F.max(top_five_at).alias("last_in_at"),
            F.max(F.when(~is_top_five, F.col("ingested_at"))).alias("left_at"),
            F.count(top_five_at).alias("snapshot_count"),
            F.min("rank").alias("best_rank"),
        )
        .filter("snapshot_count > 0")
        .drop("spell")
    )


def find_overtakes(facts: DataFrame) -> DataFrame:
    """Find lead changes between a client's own channel and a rival across their shared snapshots.

    Each channel's rank history is collected into one ``track`` array, bounded by the number of
    snapshots. The histories are then compared for each pair from ``overtake_candidates``.
    """
    rank_entry = F.struct(
        "ingested_at", F.struct("rank", "subscriber_count").alias("place")
    )
    by_channel = facts.filter(F.col("rank").isNotNull()).groupBy(
        "client_id", "channel_id", "is_owner"
    )
    rank_histories = materialize(
        by_channel.agg(F.collect_list(rank_entry).alias("track"))
    )
    pairs = overtake_candidates(rank_histories).toDF("left_id", "right_id")
    for side in ("left", "right"):
        history_lookup = rank_histories.select(
            F.col("channel_id").alias(f"{side}_id"), F.struct("*").alias(side)
        )
        pairs = join_lookup(pairs, history_lookup, [f"{side}_id"], "inner")
    comparisons = F.col("meetings")
    transitions = F.transform(
        comparisons,
        lambda current, i: F.struct(
            current.alias("now"), F.get(comparisons, i - 1).alias("before")
        ),
    )
    return (
        pairs.select(
            "left.client_id",
            F.col("left.channel_id").alias("owner_channel_id"),
            F.col("right.channel_id").alias("rival_channel_id"),
            _compare_rank_histories(F.col("left.track"), F.col("right.track")).alias(
                "meetings"
            ),
        )
        .select("*", F.inline(transitions))
        .filter("now.owner_leads != before.owner_leads")
        .select(
            "client_id",
            "owner_channel_id",
            "rival_channel_id",
            "now.ingested_at",
            F.col("before.ingested_at").alias("prev_ingested_at"),
            F.when(F.col("now.owner_leads"), "overtook")
            .otherwise("overtaken")
            .alias("event"),
            "now.subscriber_lead",
        )
    )


def overtake_candidates(tracks: DataFrame) -> DataFrame:
    """Return the (owner, rival) channel ID pairs whose rank order may have changed.

    Small clients get every owner-rival pair. For clients with many owners and many rivals, only
    pairs whose rank histories cross are returned.
    """
    smaller_side_count = F.least(
        F.count_if("is_owner"), F.count_if(~F.col("is_owner"))
    ).alias("fewer")
    client_sizes = tracks.groupBy("client_id").agg(smaller_side_count)
    large_clients = KeySet(
        client_sizes.filter(F.col("fewer") > _SMALL_CHANNEL_COUNT), "client_id"
    )
    small_client_channels = large_clients.drop(tracks)
    owners = small_client_channels.filter("is_owner").selectExpr(
        "client_id", "channel_id AS left"
    )
    rivals = small_client_channels.filter("NOT is_owner").selectExpr(
        "client_id", "channel_id AS right"
    )
    pairs = join_lookup(rivals, owners, ["client_id"], "inner").select("left", "right")
    if large_clients.is_empty():
        return pairs
    rank_entries = large_clients.keep(tracks).select(
        "client_id", "channel_id", "is_owner", F.inline("track")
    )
    points = rank_entries.selectExpr(
        "client_id AS group",
        "channel_id AS id",
        "is_owner AS is_left",
        "ingested_at AS moment",
        "struct(place.subscriber_count, -place.rank) AS standing",
    )
    return pairs.union(find_crossing_pairs(points))


def _compare_rank_histories(owner_history: Column, rival_history: Column) -> Column:
    """Compare owner and rival at each snapshot where both are ranked, in chronological order."""

    def compare_snapshot(ingested_at: Column, owner: Column, rival: Column) -> Column:
        return F.struct(
            ingested_at.alias("ingested_at"),
            (owner["rank"] < rival["rank"]).alias("owner_leads"),
            safe_difference(owner["subscriber_count"], rival["subscriber_count"]).alias(
                "subscriber_lead"
            ),
        )

    comparisons = F.map_zip_with(
        F.map_from_entries(owner_history),
        F.map_from_entries(rival_history),
        compare_snapshot,
    )
    return F.sort_array(
        F.filter(F.map_values(comparisons), lambda x: x["owner_leads"].isNotNull())
    )


def rank_within_watchlists(history: DataFrame) -> DataFrame:
    """Rank channels per watchlist and snapshot. A shared channel is ranked on each of its lists."""
    subscriber_counts = clean_channels(filter_snapshot_rows(history)).select(
        *LISTING_KEY, "ingested_at", "subscriber_count", "landing_id", "load_order"
    )
    return with_rank(
        deduplicate_by_load_order(subscriber_counts, LISTING_KEY), "client_name"
    ).drop("is_top5", "load_order")


def with_rank_movement(ranks: DataFrame) -> DataFrame:
    """Add each channel's previous rank on the same watchlist and its top-five status."""
    prev_rank = F.lag("rank").over(
        Window.partitionBy(*LISTING_KEY).orderBy("ingested_at")
    )
    return ranks.withColumn("prev_rank", prev_rank).withColumn(
        "status_top5", top_five_status(F.col("rank"), F.col("prev_rank"))
    )


def get_themes_by_slug(themes: DataFrame) -> DataFrame:
    """Return the distinct themes for each normalized channel handle."""
    slug = handle_slug(F.col("channel_handle")).alias("slug")
    return themes.filter(F.col("theme").isNotNull()).select(slug, "theme").distinct()


def get_top_channels_by_theme(
    history: DataFrame, themes: DataFrame, limit: int = TOP_RANKS
) -> DataFrame:
    """Return each theme's top ``limit`` channels by subscriber count in the latest snapshot."""
    latest_readings = (
        get_channel_readings(filter_to_latest_snapshot(history))
        .filter(F.col("subscriber_count").isNotNull())
        .withColumn("slug", handle_slug(F.col("channel_handle")))
    )
    themed_channels = join_lookup(
        latest_readings, get_themes_by_slug(themes), ["slug"], "inner"
    )
    top_channels = top_per_key(
        themed_channels, ["theme"], [F.desc("subscriber_count"), "channel_id"], limit
    )
    return top_channels.select(
        "theme",
        "position",
        "channel_id",
        "channel_title",
        "subscriber_count",
        "view_count",
    )

"""The star schema and its marts, as DataFrames over the snapshot history."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.metrics import (
    aggregate_engagement_rate,
    posting_cadence,
    round_half_even,
)
from watchlake.operators.keyed import KeySet, join_lookup, estimate_lookup_bytes
from watchlake.operators.lineage import materialize
from watchlake.plans.gold.roster import Roster
from watchlake.plans.gold.series import (
    growth,
    get_latest_video_facts,
    with_rank,
    with_video_attributes,
)
from watchlake.plans.gold.video_history import VideoHistory
from watchlake.plans.silver.history import (
    filter_to_snapshot,
    get_channel_readings,
    filter_snapshot_rows,
)
from watchlake.sources import schemas
from watchlake.sources.files import empty_table
from watchlake.sources.lake import Lake

ENGAGEMENT_DECIMALS = 5
CADENCE_DECIMALS = 2

_UNRANKED_FACT_COLUMNS = schemas.columns(
    schemas.GOLD["fact_channel_stats"], rank=None, is_top5=None
).names


class StarSchema:
    """Gold tables built from a snapshot history, each exposed as an attribute of the same name.

    ``channels`` and ``videos`` may be raw or cleaned. Pass ``lake`` only if they are its silver
    tables, which allows redundant deduplication to be skipped. If ``roster`` is omitted, it is
    computed eagerly in one pass.
    """

    def __init__(
        self,
        channels: DataFrame,
        videos: DataFrame | None = None,
        *,
        lake: Lake | None = None,
        roster: Roster | None = None,
    ) -> None:
        if videos is None:
            videos = empty_table(channels.sparkSession, schemas.SILVER_VIDEOS)
        self.lake = lake
        self.roster = roster or Roster(channels)
        self.videos = VideoHistory(videos, self.roster, merged=lake is not None)
        self._channels = channels

    @classmethod
    def of_lake(cls, lake: Lake, roster: Roster | None = None) -> StarSchema:
        """Build the star schema from a lake's silver tables."""
        return cls(
            lake.silver_channels.scan(),
            lake.silver_videos.scan(),
            lake=lake,
            roster=roster,
        )

    @cached_property
    def canonical_channels(self) -> DataFrame:
        """Channel readings mapped to the latest client; ``listed_client`` is the original name."""
        readings = get_channel_readings(self._channels).selectExpr(
            "*", "client_name AS listed_client"
        )
        relabelled = self.roster.relabelled(readings, "client_name", "is_owner")
        return relabelled.select(*schemas.SILVER_CHANNELS.names, "listed_client")

    @cached_property
    def canonical_videos(self) -> DataFrame:
        """Video rows mapped to their channel's latest client and deduplicated across clients."""
        return self.videos.canonical(ids=False).select(*schemas.SILVER_VIDEOS.names)

    @cached_property
    def dim_client(self) -> DataFrame:
        """Client dimension with dense surrogate keys.

        Keys are only stable within a build, because a new name renumbers the clients after it.
        """
        return _select_gold_columns(self.roster.clients, "dim_client")

    @cached_property
    def dim_channel(self) -> DataFrame:
        """Channel dimension with each channel's first-seen attributes."""
        return _select_gold_columns(self.roster.channels, "dim_channel")

    @cached_property
    def dim_video(self) -> DataFrame:
        """Video dimension with each video's first-seen attributes."""
        return _select_gold_columns(self.videos.first_seen(), "dim_video")

    @cached_property
    def fact_channel_stats(self) -> DataFrame:
        """Channel readings, ranked within each client and snapshot."""
        return build_ranked_facts(self._assigned_readings, self.roster)

    @cached_property
    def channel_facts_by_time(self) -> DataFrame:
        """``fact_channel_stats`` range-partitioned by time, so each task covers only a few days.

        The ranking reuses the same shuffle.
        """
        readings = self._assigned_readings.repartitionByRange(
            "ingested_at", "client_id"
        )
        return build_ranked_facts(readings, self.roster)

    @cached_property
    def fact_video_stats(self) -> DataFrame:
        """Video counters per snapshot. ``client_id`` is null for a client without channel rows."""
        return _select_gold_columns(self.videos.canonical(), "fact_video_stats")

    @cached_property
    def mart_channel_growth(self) -> DataFrame:
        """Growth and rank change of each channel between its consecutive snapshots."""
        return growth(self.fact_channel_stats)

    @cached_property
    def mart_channel_snapshot(self) -> DataFrame:
        """Channel metrics at the latest snapshot. Channels missing from it have no row."""
        metrics = _aggregate_video_metrics(
            self.videos.current_by_channel(), "channel_id"
        )
        snapshot = self.current_channels.join(metrics, "channel_id", "left")
        return _select_gold_columns(snapshot, "mart_channel_snapshot")

    @cached_property
    def channel_video_metrics(self) -> DataFrame:
        """Each channel's view-weighted engagement and posting cadence at the latest snapshot."""
        metrics = _aggregate_video_metrics(
            self.videos.current(), "client_name", "channel_id"
        )
        return (
            self.roster.with_client_id(metrics)
            .filter(F.col("client_id").isNotNull())
            .select("client_id", "channel_id", "engagement_rate", "videos_per_week")
        )

    @cached_property
    def current_channels(self) -> DataFrame:
        """Channel facts for the latest snapshot, with first-seen titles."""
        latest = filter_to_snapshot(self.roster.channels, self.roster.newest_snapshot)
        return _rank_readings(
            self.roster.with_client_id(latest), self.roster, "channel_title"
        )

    @cached_property
    def current_growth(self) -> DataFrame:
        """Growth rows for the latest snapshot."""
        facts = build_ranked_facts(self.recent_readings, self.roster)
        return filter_to_snapshot(growth(facts), self.roster.newest_snapshot)

    @cached_property
    def recent_readings(self) -> DataFrame:
        """Watchlist readings at the latest snapshot and at each current member's previous one."""
        history = filter_snapshot_rows(self._channels)
        latest_ts = self.roster.newest_snapshot
        channels = self.roster.with_client_id(self.roster.channels)
        previous = history.filter(F.col("ingested_at") < latest_ts).groupBy(
            "channel_id"
        )
        client_snapshots = (
            filter_to_snapshot(channels, latest_ts)
            .join(
                previous.agg(F.max("ingested_at").alias("before")), "channel_id", "left"
            )
            .groupBy("client_id")
            .agg(F.array_append(F.collect_set("before"), latest_ts).alias("instants"))
        )
        snapshot_ts = F.explode("instants").alias("ingested_at")
        channel_snapshots = join_lookup(
            channels, client_snapshots, ["client_id"], "inner"
        )
        lookup = materialize(
            channel_snapshots.select("channel_id", "client_id", "is_owner", snapshot_ts)
        )
        lookup_bytes = lookup.select(estimate_lookup_bytes("channel_id")).first()[0]
        join_keys = ["channel_id", "ingested_at"]
        return get_channel_readings(
            join_lookup(
                history.drop("is_owner"), lookup, join_keys, "inner", lookup_bytes
            )
        )

    def last_collected_videos(self, channels: KeySet) -> DataFrame:
        """Return videos, with attributes, from each given channel's own latest video snapshot."""
        boundary_history = self.videos.ends(channels)
        facts = get_latest_video_facts(channels.keep(boundary_history.last_seen()))
        return materialize(with_video_attributes(facts, boundary_history.first_seen()))

    @cached_property
    def _assigned_readings(self) -> DataFrame:
        return self.roster.assigned(get_channel_readings(self._channels))


def build_ranked_facts(readings: DataFrame, roster: Roster) -> DataFrame:
    """Build ranked channel facts. Readings must have ``client_id`` and cover whole watchlists."""
    return _select_gold_columns(_rank_readings(readings, roster), "fact_channel_stats")


def _rank_readings(
    readings: DataFrame, roster: Roster, *extra_columns: str
) -> DataFrame:
    projected = readings.select(*_UNRANKED_FACT_COLUMNS, "load_order", *extra_columns)
    return with_rank(projected, "client_id", roster.longest_list).drop("load_order")


def _aggregate_video_metrics(videos: DataFrame, *keys: str) -> DataFrame:
    return videos.groupBy(*keys).agg(
        round_half_even(aggregate_engagement_rate(), ENGAGEMENT_DECIMALS).alias(
            "engagement_rate"
        ),
        round_half_even(posting_cadence(), CADENCE_DECIMALS).alias("videos_per_week"),
    )


def _select_gold_columns(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(*schemas.GOLD[table_name].names)

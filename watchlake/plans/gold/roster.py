"""Map each channel to its client.

Clients can be renamed and channels can move between watchlists, but channel ids are stable. A
channel's entire history is therefore assigned to the client in its latest reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.clock import instant_of
from watchlake.operators.keyed import join_lookup, estimate_lookup_bytes
from watchlake.operators.lineage import materialize
from watchlake.operators.ordered import with_sequence
from watchlake.plans.silver.cleaning import clean_channels
from watchlake.plans.silver.history import filter_snapshot_rows

_FIRST_SEEN_COLUMNS = (
    "channel_handle",
    "channel_title",
    "channel_country",
    "channel_published_at",
)
_LATEST_COLUMNS = (
    "client_name",
    "is_owner",
    "subscriber_count",
    "view_count",
    "video_count",
)


def summarize_channels(history: DataFrame) -> DataFrame:
    """Aggregate raw or cleaned history into one cleaned row per channel.

    The client, owner flag and metrics come from the channel's latest reading, and the descriptive
    attributes from its first.
    """
    first_arrival = F.struct("ingested_at", "load_order").alias("first_arrival")
    first_seen_order = F.struct(-F.unix_micros("ingested_at"), "load_order")
    by_channel = filter_snapshot_rows(history).groupBy("channel_id")
    boundary_readings = by_channel.agg(
        F.max(F.struct("ingested_at", "load_order", *_LATEST_COLUMNS)).alias("newest"),
        F.max_by(F.struct(first_arrival, *_FIRST_SEEN_COLUMNS), first_seen_order).alias(
            "first"
        ),
    )
    return clean_channels(boundary_readings.select("channel_id", "newest.*", "first.*"))


class Roster:
    """Channel and client lookup tables, computed eagerly in a single pass over the history.

    ``channels`` is the output of ``summarize_channels``. ``clients`` are numbered from 1 in name
    order, each with the handle of its earliest-seen owned channel. ``newest_snapshot`` is the
    latest snapshot timestamp as a literal, and ``longest_list`` is the largest watchlist size.
    """

    def __init__(self, history: DataFrame) -> None:
        self.channels = materialize(summarize_channels(history))
        watchlists = with_sequence(
            _summarize_watchlists(self.channels), ["client_name"], "client_id"
        )
        self.clients = watchlists.select("client_id", "client_name", "owner_handle")
        latest_micros, self.longest_list, self._channel_bytes, self._client_bytes = (
            watchlists.agg(
                F.unix_micros(F.max("newest")),
                F.max("channels"),
                F.sum("bytes"),
                estimate_lookup_bytes("client_name"),
            ).first()
        )
        self.newest_snapshot = instant_of(latest_micros)

    def assignments(self) -> DataFrame:
        """Return each channel's ``client_id`` and ``is_owner``."""
        return self.with_client_id(self.channels).select(
            "channel_id", "client_id", "is_owner"
        )

    def with_client_id(self, df: DataFrame) -> DataFrame:
        """Add ``client_id`` by joining on ``client_name``; null for a client with no channels."""
        client_ids = self.clients.drop("owner_handle")
        return join_lookup(
            df, client_ids, ["client_name"], table_bytes=self._client_bytes
        )

    def assigned(self, df: DataFrame) -> DataFrame:
        """Join each row to its channel's current ``client_id`` and ``is_owner``."""
        return self._per_channel(df.drop("is_owner"), self.assignments())

    def relabelled(self, df: DataFrame, *columns: str) -> DataFrame:
        """Overwrite ``columns`` with the channel's latest values; unmatched rows are unchanged."""
        latest_values = self.channels.select(
            "channel_id", F.struct(*columns).alias("_newest")
        )
        replacements = {name: F.coalesce(f"_newest.{name}", name) for name in columns}
        return (
            self._per_channel(df, latest_values)
            .withColumns(replacements)
            .drop("_newest")
        )

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose channel is not in the roster."""
        return self._per_channel(df, self.channels.select("channel_id"), "left_anti")

    def _per_channel(
        self, df: DataFrame, lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        return join_lookup(df, lookup, ["channel_id"], how, self._channel_bytes)


def _summarize_watchlists(channels: DataFrame) -> DataFrame:
    owned_channel = F.when(
        F.col("is_owner"), F.struct("first_arrival", "channel_handle")
    )
    return channels.groupBy("client_name").agg(
        F.min(owned_channel)["channel_handle"].alias("owner_handle"),
        F.max("ingested_at").alias("newest"),
        F.count("*").alias("channels"),
        estimate_lookup_bytes("channel_id", "client_name").alias("bytes"),
    )

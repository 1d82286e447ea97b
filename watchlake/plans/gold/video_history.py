"""Video history mapped to each channel's latest client and deduplicated across clients.

Deduplication has two stages, and both keep the most recently loaded row. The silver stage keeps one
row per listing client, video and snapshot. After relabelling, the canonical stage keeps one row per
client, channel, video and snapshot. This is the largest table by far, so each method uses a plan
optimized for the subset it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.keyed import (
    KeySet,
    get_broadcast_limit,
    first_per_key,
    join_lookup,
    estimate_lookup_bytes,
)
from watchlake.operators.lineage import materialize
from watchlake.operators.sieve import BloomFilter
from watchlake.plans.gold.roster import Roster
from watchlake.plans.silver.cleaning import clean_videos
from watchlake.plans.silver.history import (
    filter_to_snapshot,
    filter_snapshot_rows,
    build_boundary_filter,
    deduplicate_by_load_order,
)

_READING_KEY = ("video_id", "ingested_at")
_SILVER_KEY = ("video_id", "client_name")
_CANONICAL_KEY = ("video_id", "channel_id", "client_name")

_ATTRIBUTE_COLUMNS = (
    "video_title",
    "video_published_at",
    "video_duration",
    "video_definition",
)
_COUNTER_COLUMNS = ("view_count", "like_count", "favorite_count", "comment_count")
_LANDING_METADATA_COLUMNS = ("channel_handle", "landed_at")


class VideoHistory:
    """Deduplicated views over raw or cleaned video rows.

    Set ``merged`` only if the rows have already been through silver deduplication.
    """

    def __init__(self, rows: DataFrame, roster: Roster, merged: bool) -> None:
        self._rows = rows
        self._roster = roster
        self._merged = merged

    def canonical(self, *, ids: bool = True) -> DataFrame:
        """Return all canonical rows.

        ``ids`` adds ``client_id``, which is null for a client without channel rows.

        A single lookup resolves the client name and id. It joins on channel and client, so a
        channel on every watchlist does not become a hot key. Both deduplication stages then share
        one shuffle, which unique readings skip. If the lookup is too large to broadcast, unique
        readings skip that join too, unless their client name changes.
        """
        join_keys = ["channel_id", "client_name"]
        listings = (
            self._rows.select(*join_keys)
            .distinct()
            .withColumn("listed", F.col("client_name"))
        )
        with_ids = self._roster.with_client_id if ids else lambda rows: rows
        resolved = with_ids(self._relabelled(listings)).withColumnRenamed(
            "client_name", "new"
        )
        client_lookup = materialize(resolved.withColumnRenamed("listed", "client_name"))
        lookup_bytes = client_lookup.select(
            estimate_lookup_bytes(*join_keys, "new")
        ).first()[0]

        def clean_and_join_clients(rows: DataFrame) -> DataFrame:
            return join_lookup(
                clean_videos(rows), client_lookup, join_keys, "inner", lookup_bytes
            )

        duplicates, unique = self._copied_and_alone()
        if lookup_bytes <= get_broadcast_limit(client_lookup.sparkSession):
            unique = clean_and_join_clients(unique)
        else:
            rename_filter = BloomFilter.of(
                client_lookup.filter("new IS DISTINCT FROM client_name"), join_keys
            )
            renamed, unchanged = rename_filter.split(unique)
            unchanged = clean_videos(unchanged).withColumn("new", F.col("client_name"))
            unique = with_ids(unchanged).unionByName(clean_and_join_clients(renamed))
        duplicates = clean_and_join_clients(duplicates)
        if not self._merged:
            duplicates = deduplicate_by_load_order(
                duplicates.repartition(*_READING_KEY), _SILVER_KEY
            )
        deduplicated = unique.unionByName(
            deduplicate_by_load_order(duplicates, ["video_id", "channel_id", "new"])
        )
        return deduplicated.drop("client_name").withColumnRenamed("new", "client_name")

    def first_seen(self) -> DataFrame:
        """Return the channel, snapshot time and attributes of each video's earliest canonical row.

        Ties go to the row that was loaded first. Most videos have only one row in their first
        snapshot, so they skip deduplication and its shuffle.
        """
        rows = filter_snapshot_rows(self._rows).drop(
            *_COUNTER_COLUMNS, *_LANDING_METADATA_COLUMNS
        )
        first_snapshot_filter = build_boundary_filter(rows, ["video_id"], F.min)
        earliest, _ = first_snapshot_filter.split(rows)
        if first_snapshot_filter.is_selective:
            earliest = materialize(earliest)
        duplicates, unique = BloomFilter.of_repeated(earliest, ["video_id"]).split(
            earliest
        )
        # Only a video's first snapshot matters, so each stage also drops later snapshots.
        dedup_order = [F.asc("ingested_at"), F.desc("load_order")]
        silver = first_per_key(duplicates, _SILVER_KEY, dedup_order)
        canonical = first_per_key(self._relabelled(silver), _CANONICAL_KEY, dedup_order)
        deduplicated = first_per_key(
            canonical, ["video_id"], ["ingested_at", "load_order"]
        )
        return clean_videos(unique.unionByName(deduplicated)).drop("client_name")

    def last_seen(self) -> DataFrame:
        """Return the latest canonical row per video and channel. Valid for roster channels."""
        latest_first = [F.desc("ingested_at"), F.desc("load_order")]
        latest = first_per_key(
            self._silver(self._rows), ["video_id", "channel_id"], latest_first
        )
        return clean_videos(latest).drop("client_name")

    def ends(self, channels: KeySet) -> VideoHistory:
        """Prune the history to the rows ``first_seen`` and ``last_seen`` need for ``channels``.

        Keeps each video's first and last snapshot, or all its rows if it has changed channel. This
        takes two scans, and only first-snapshot rows keep their descriptive attributes. Other
        readings may remain too, so the result is not valid for videos of other channels.
        """
        rows = filter_snapshot_rows(self._rows).drop(*_LANDING_METADATA_COLUMNS)
        # min() on a string column forces a sort, so pre-aggregate without it first.
        video_channel_bounds = rows.groupBy("video_id", "channel_id").agg(
            F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")
        )
        bounds = video_channel_bounds.groupBy("video_id").agg(
            F.array(F.min("first"), F.max("last")).alias("ends"),
            F.min("channel_id").alias("channel_id"),
            (F.count("*") > 1).alias("moved"),
        )
        bounds = channels.marked(bounds, "wanted").filter("wanted OR moved")
        bounds = materialize(bounds.select("video_id", "ends", "moved"))
        boundary_rows = materialize(
            self._silver(_prefilter_boundary_rows(rows, bounds))
        )
        return VideoHistory(boundary_rows, self._roster, merged=True)

    def current(self) -> DataFrame:
        """Return the canonical rows at the latest channel snapshot."""
        return deduplicate_by_load_order(
            self._relabelled(self._current_silver()), _CANONICAL_KEY
        )

    def current_by_channel(self) -> DataFrame:
        """Return the ``current`` rows without the client lookup.

        Valid for roster channels, which each map to a single client.
        """
        return deduplicate_by_load_order(
            self._current_silver(), ["video_id", "channel_id"]
        ).drop("client_name")

    def _copied_and_alone(self) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible duplicates and rows known to be unique."""
        rows = filter_snapshot_rows(self._rows)
        if not self._merged:
            return BloomFilter.of_repeated(rows, _READING_KEY).split(rows)
        # Merged rows only have duplicates if several clients collected a channel in one snapshot.
        keys = ["channel_id", "ingested_at"]
        return BloomFilter.of_repeated(
            rows.select(*keys, "client_name").distinct(), keys
        ).split(rows)

    def _current_silver(self) -> DataFrame:
        return self._silver(
            clean_videos(filter_to_snapshot(self._rows, self._roster.newest_snapshot))
        )

    def _silver(self, rows: DataFrame) -> DataFrame:
        return (
            filter_snapshot_rows(rows)
            if self._merged
            else deduplicate_by_load_order(filter_snapshot_rows(rows), _SILVER_KEY)
        )

    def _relabelled(self, rows: DataFrame) -> DataFrame:
        return self._roster.relabelled(rows, "client_name")


def _prefilter_boundary_rows(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Drop most rows between each video's first and last snapshot, unless it changed channel.

    An exact join is added only if one of the Bloom filters is not selective enough.
    """
    bloom_filters = {
        "at_first": BloomFilter.of(
            bounds.withColumn("ingested_at", F.get("ends", 0)), _READING_KEY
        ),
        "at_last": BloomFilter.of(
            bounds.withColumn("ingested_at", F.get("ends", 1)), _READING_KEY
        ),
        "of_moved": BloomFilter.of(bounds.filter("moved"), ["video_id"]),
    }
    flagged = rows
    for name, bloom_filter in bloom_filters.items():
        flagged = bloom_filter.marked(flagged, name)
    attribute_columns = [name for name in _ATTRIBUTE_COLUMNS if name in rows.columns]
    first_seen_attributes = {
        name: F.when(F.col("at_first"), F.col(name)) for name in attribute_columns
    }
    candidates = flagged.filter(" OR ".join(bloom_filters)).withColumns(
        first_seen_attributes
    )
    if not all(bloom_filter.is_selective for bloom_filter in bloom_filters.values()):
        joined = join_lookup(candidates, bounds, ["video_id"], "inner")
        candidates = joined.filter("moved OR array_contains(ends, ingested_at)")
    return candidates.select(*rows.columns)

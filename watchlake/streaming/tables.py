"""The tables that streams maintain in a lake."""

from __future__ import annotations

from pyspark.sql import functions as F

from watchlake.functions.clock import utc_day
from watchlake.sources.lake import CHANNEL_KEY, Lake
from watchlake.sources.schemas import DOUBLE, TIMESTAMP, LONG, STRING, columns
from watchlake.sources.table import (
    SNAPSHOT_DAY_PARTITIONING,
    PartitionedTable,
    Partitioning,
    Table,
    hash_partitioning,
)

_LISTING_KEY_SCHEMA = columns(
    client_name=STRING, channel_id=STRING, ingested_at=TIMESTAMP
)

FIRST_ARRIVALS = columns(_LISTING_KEY_SCHEMA, landing_id=LONG, subscriber_count=LONG)
GROWTH = columns(
    channel_id=STRING,
    ingested_at=TIMESTAMP,
    prev_ingested_at=TIMESTAMP,
    subscriber_count=LONG,
    delta_subscribers=LONG,
    view_count=LONG,
    delta_views=LONG,
    landing_id=LONG,
)
WATCHLIST_RANKS = columns(
    _LISTING_KEY_SCHEMA, subscriber_count=LONG, landing_id=LONG, rank=LONG
)
ALERTS = columns(_LISTING_KEY_SCHEMA, rank=LONG, prev_rank=LONG, status_top5=STRING)
FIRST_SEEN_VIDEOS = columns(
    channel_id=STRING,
    video_id=STRING,
    video_title=STRING,
    video_published_at=TIMESTAMP,
    first_seen_at=TIMESTAMP,
    load_order=LONG,
)
UPLOADS = columns(FIRST_SEEN_VIDEOS, load_order=None, delay_seconds=LONG)
CALL_HEALTH = columns(
    hour_start=TIMESTAMP,
    endpoint=STRING,
    calls=LONG,
    errors=LONG,
    error_rate=DOUBLE,
    mean_duration_ms=DOUBLE,
    max_duration_ms=DOUBLE,
)

_CHANNEL_PARTITIONING = hash_partitioning("channel_id")
_CALL_MONTH_PARTITIONING = Partitioning(
    "call_month", lambda: F.trunc(utc_day("hour_start"), "month")
)


class StreamingTables:
    """Streaming output tables, plus the rank and first-seen state tables for alerts and uploads."""

    def __init__(self, lake: Lake) -> None:
        spark, root = lake.spark, f"{lake.root}/live"
        self.first_arrivals = Table(spark, f"{root}/first_arrivals", FIRST_ARRIVALS)
        self.growth = PartitionedTable(
            spark,
            f"{root}/growth",
            GROWTH,
            SNAPSHOT_DAY_PARTITIONING,
            ["channel_id", "ingested_at"],
        )
        self.list_ranks = PartitionedTable(
            spark,
            f"{root}/list_ranks",
            WATCHLIST_RANKS,
            SNAPSHOT_DAY_PARTITIONING,
            CHANNEL_KEY,
        )
        self.alerts = PartitionedTable(
            spark, f"{root}/alerts", ALERTS, SNAPSHOT_DAY_PARTITIONING, CHANNEL_KEY
        )
        self.sightings = PartitionedTable(
            spark, f"{root}/sightings", FIRST_SEEN_VIDEOS, _CHANNEL_PARTITIONING
        )
        self.uploads = PartitionedTable(
            spark,
            f"{root}/uploads",
            UPLOADS,
            _CHANNEL_PARTITIONING,
            ["channel_id", "video_id"],
        )
        self.call_health = PartitionedTable(
            spark,
            f"{root}/call_health",
            CALL_HEALTH,
            _CALL_MONTH_PARTITIONING,
            ["hour_start", "endpoint"],
        )

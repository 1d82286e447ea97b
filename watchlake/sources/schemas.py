"""Explicit schemas for every table that is read or written. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **overrides: DataType | None) -> StructType:
    """Merge ``base_schemas`` into one schema of nullable columns.

    Each override adds a column, changes its type or, if ``None``, drops it.
    """
    merged = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | overrides
    return StructType(
        [StructField(name, dtype) for name, dtype in merged.items() if dtype]
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field of ``schema`` that is missing from ``df``."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


# Input from the collectors. Counts and most timestamps are still unparsed strings.

BRONZE_CHANNELS = columns(
    client_name=STRING,
    is_owner=BOOLEAN,
    channel_handle=STRING,
    channel_id=STRING,
    channel_title=STRING,
    channel_published_at=STRING,
    channel_country=STRING,
    view_count=STRING,
    subscriber_count=STRING,
    video_count=STRING,
    uploads_playlist_id=STRING,
    ingested_at=STRING,
    landing_id=LONG,
    landed_at=TIMESTAMP,
)
BRONZE_VIDEOS = columns(
    client_name=STRING,
    channel_id=STRING,
    channel_handle=STRING,
    video_id=STRING,
    video_title=STRING,
    video_published_at=STRING,
    video_duration=STRING,
    video_definition=STRING,
    view_count=STRING,
    like_count=STRING,
    favorite_count=STRING,
    comment_count=STRING,
    ingested_at=STRING,
    landing_id=LONG,
    landed_at=TIMESTAMP,
)
PENDING_RUNS = columns(
    run_id=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    ingested_at=STRING,
    watchlist=STRING,
)
API_RESPONSES = columns(
    response_id=LONG,
    run_id=STRING,
    client_name=STRING,
    channel_handle=STRING,
    endpoint=STRING,
    page_no=INT,
    resource=STRING,
    called_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    http_status=LONG,
    error_type=STRING,
    error_message=STRING,
    body=STRING,
)
API_CALLS = columns(
    run_id=STRING,
    called_at=STRING,
    finished_at=STRING,
    endpoint=STRING,
    resource=STRING,
    status=STRING,
    duration_ms=DOUBLE,
    http_status=LONG,
    error_type=STRING,
    error_message=STRING,
)
RUN_LOG = columns(
    run_id=STRING,
    started_at=STRING,
    finished_at=STRING,
    ingested_at=STRING,
    status=STRING,
    duration_seconds=DOUBLE,
    requested_channels=LONG,
    successful_channels=LONG,
    failed_channels=LONG,
    successful_video_channels=LONG,
    failed_video_channels=LONG,
    api_calls=LONG,
    api_errors=LONG,
    stage_errors=LONG,
    total_errors=LONG,
    error_message=STRING,
    data_latest_at=STRING,
    fact_channel_rows=LONG,
    fact_video_rows=LONG,
    gold_rows=LONG,
    record_id=LONG,
)
LAYER_CAPTURES = columns(
    captured_at=STRING,
    layer=STRING,
    table_name=STRING,
    file_count=LONG,
    row_count=LONG,
    capture_id=LONG,
)
DASHBOARD_SELECTIONS = columns(
    selection_id=LONG,
    client_name=STRING,
    highlight_channel_id=STRING,
    channel_ids=ArrayType(STRING),
    metric=STRING,
    top_n=INT,
)
CHANNEL_THEMES = columns(channel_handle=STRING, theme=STRING)
CHANNEL_EARNINGS = columns(
    report_id=LONG,
    channel_id=STRING,
    week_end=TIMESTAMP,
    views=LONG,
    watch_minutes=LONG,
    revenue_cents=LONG,
)

# JSON schemas as DDL strings. One response schema covers channels, playlist pages and videos.

# Leaf fields use variant so their JSON types can be validated; string would accept any value.
WATCHLIST_JSON_SCHEMA = """
    clientes array<struct<cliente: variant, meu_canal: variant, canais: array<variant>>>
"""
RESPONSE_JSON_SCHEMA = """
    nextPageToken string,
    items array<struct<
        id: string,
        snippet: struct<title: string, publishedAt: string, country: string>,
        contentDetails: struct<
            relatedPlaylists: struct<uploads: string>,
            videoId: string,
            duration: string,
            definition: string
        >,
        statistics: struct<
            viewCount: string,
            subscriberCount: string,
            videoCount: string,
            likeCount: string,
            favoriteCount: string,
            commentCount: string
        >
    >>
"""

# Landing zone: raw rows from the runs being processed, with lineage columns.

LINEAGE = columns(run_id=STRING, file_key=STRING)
LANDED_CHANNELS = columns(LINEAGE, BRONZE_CHANNELS, landing_id=None, landed_at=None)
LANDED_VIDEOS = columns(
    LINEAGE, columns(row_no=LONG), BRONZE_VIDEOS, landing_id=None, landed_at=None
)

# Silver: typed history.

SILVER_CHANNELS = columns(
    BRONZE_CHANNELS,
    channel_published_at=TIMESTAMP,
    view_count=LONG,
    subscriber_count=LONG,
    video_count=LONG,
    ingested_at=TIMESTAMP,
    landed_at=None,
)
SILVER_VIDEOS = columns(
    client_name=STRING,
    channel_id=STRING,
    channel_handle=STRING,
    video_id=STRING,
    video_title=STRING,
    video_published_at=TIMESTAMP,
    video_duration=STRING,
    video_duration_seconds=LONG,
    video_definition=STRING,
    view_count=LONG,
    like_count=LONG,
    favorite_count=LONG,
    comment_count=LONG,
    ingested_at=TIMESTAMP,
    landing_id=LONG,
)

# Gold: the star schema and its marts.

GOLD = {
    "dim_client": columns(client_id=LONG, client_name=STRING, owner_handle=STRING),
    "dim_channel": columns(
        channel_id=STRING,
        channel_handle=STRING,
        channel_title=STRING,
        channel_country=STRING,
        channel_published_at=TIMESTAMP,
    ),
    "dim_video": columns(
        video_id=STRING,
        channel_id=STRING,
        video_title=STRING,
        video_published_at=TIMESTAMP,
        video_duration=STRING,
        video_duration_seconds=LONG,
        video_definition=STRING,
    ),
    "fact_channel_stats": columns(
        client_id=LONG,
        channel_id=STRING,
        ingested_at=TIMESTAMP,
        subscriber_count=LONG,
        view_count=LONG,
        video_count=LONG,
        rank=LONG,
        is_top5=BOOLEAN,
        is_owner=BOOLEAN,
    ),
    "fact_video_stats": columns(
        client_id=LONG,
        channel_id=STRING,
        video_id=STRING,
        ingested_at=TIMESTAMP,
        view_count=LONG,
        like_count=LONG,
        favorite_count=LONG,
        comment_count=LONG,
    ),
    "mart_channel_growth": columns(
        client_id=LONG,
        channel_id=STRING,
        ingested_at=TIMESTAMP,
        subscriber_count=LONG,
        delta_subscribers=LONG,
        view_count=LONG,
        delta_views=LONG,
        rank=LONG,
        prev_rank=LONG,
        rank_delta=LONG,
        movement=STRING,
        is_top5=BOOLEAN,
        was_top5=BOOLEAN,
        status_top5=STRING,
    ),
    "mart_channel_snapshot": columns(
        client_id=LONG,
        channel_id=STRING,
        channel_title=STRING,
        ingested_at=TIMESTAMP,
        rank=LONG,
        is_top5=BOOLEAN,
        is_owner=BOOLEAN,
        subscriber_count=LONG,
        view_count=LONG,
        video_count=LONG,
        engagement_rate=DOUBLE,
        videos_per_week=DOUBLE,
    ),
}

# Incremental state stored with each gold build, so the next build avoids a full history scan.

_LOAD_ORDER = columns(LINEAGE, landing_id=LONG)
_INGESTION_METADATA = columns(ingested_at=TIMESTAMP, load_order=_LOAD_ORDER)
GOLD_STATE = {
    "roster": columns(
        GOLD["dim_channel"],
        _INGESTION_METADATA,
        client_name=STRING,
        is_owner=BOOLEAN,
        subscriber_count=LONG,
        view_count=LONG,
        video_count=LONG,
        first_arrival=_INGESTION_METADATA,
    ),
    "first_videos": columns(GOLD["dim_video"], ingested_at=TIMESTAMP),
}

# Telemetry, with parsed timestamps.

RUNS = columns(
    RUN_LOG,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    ingested_at=TIMESTAMP,
    data_latest_at=TIMESTAMP,
)
CALLS = columns(API_CALLS, called_at=TIMESTAMP, finished_at=TIMESTAMP, response_id=LONG)
FAILURES = columns(
    run_id=STRING,
    task_no=LONG,
    client_name=STRING,
    channel_handle=STRING,
    stage=STRING,
    reason=STRING,
)
CAPTURES = columns(LAYER_CAPTURES, row_delta=LONG)

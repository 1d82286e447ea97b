"""Write a deliberately corrupted copy of an input directory for tests.

The copy has skewed keys (one hot value gets a third of the rows), videos assigned to multiple
channels, nulls in optional columns, zero-date snapshot timestamps and duplicate rows.
Corruption depends only on the row ID, so existing duplicates remain identical.
"""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.support import sql

# Table name -> (row ID expression, columns to skew, nullable columns).
_CORRUPTION_RULES = {
    "bronze_channels": (
        "landing_id",
        "client_name channel_id is_owner subscriber_count",
        "channel_title channel_country channel_published_at view_count subscriber_count",
    ),
    "bronze_videos": (
        "landing_id",
        "client_name channel_id video_id",
        "video_title video_published_at video_duration view_count like_count comment_count",
    ),
    "pending_runs": ("run_id", "", ""),
    "api_responses": ("response_id", "resource", "body error_message http_status"),
    "api_calls": (
        "called_at",
        "resource status run_id",
        "http_status error_type error_message",
    ),
    "run_log": (
        "record_id",
        "run_id finished_at",
        "finished_at data_latest_at api_calls",
    ),
    "layer_captures": ("capture_id", "captured_at", ""),
    "dashboard_selections": ("selection_id", "client_name", "channel_ids metric top_n"),
    "channel_themes": ("channel_handle", "theme", "theme"),
    "channel_earnings": (
        "report_id",
        "channel_id",
        "views watch_minutes revenue_cents",
    ),
}
_TABLES_WITHOUT_DUPLICATES = ("pending_runs", "layer_captures", "dashboard_selections")


def write_dirty_copy(source_dir: str, target_dir: str) -> None:
    for table, (row_id, skewed_columns, nullable_columns) in _CORRUPTION_RULES.items():
        query = f"FROM {table}"
        for column in skewed_columns.split():
            hot_value_sql = f"(SELECT min({column}) FROM {table} WHERE {column} > '2')"
            value = "true" if column == "is_owner" else hot_value_sql
            query = _replace_column_sql(
                query, column, f"hash({row_id}, 'hot {column}') % 3 = 0", value
            )
        for column in nullable_columns.split():
            query = _replace_column_sql(
                query, column, f"hash({row_id}, 'null {column}') % 11 = 0", "NULL"
            )
        if table.startswith("bronze"):
            query = _replace_column_sql(
                query, "ingested_at", f"hash({row_id}) % 97 = 0", "'0001-01-01'"
            )
        if table not in _TABLES_WITHOUT_DUPLICATES:
            query = f"{query} UNION ALL FROM ({query}) WHERE hash({row_id}) % 5 = 0"
        pq.write_table(sql(source_dir, query), f"{target_dir}/{table}.parquet")


def _replace_column_sql(query: str, column: str, condition: str, value: str) -> str:
    return f"SELECT * REPLACE (IF({condition}, {value}, {column}) AS {column}) FROM ({query})"

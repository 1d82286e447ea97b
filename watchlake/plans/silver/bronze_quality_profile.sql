WITH cells AS (
    SELECT 'bronze_channels' AS table_name, landed_at, column_name, raw
    FROM bronze_channels UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        view_count, subscriber_count, video_count, channel_published_at, ingested_at
    ))
    UNION ALL
    SELECT 'bronze_videos', landed_at, column_name, raw
    FROM bronze_videos UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        view_count, like_count, favorite_count, comment_count, video_published_at,
        video_duration, ingested_at
    ))
)
SELECT table_name, timezone('UTC', landed_at)::DATE AS landed_date, column_name,
       count(*) AS row_count, count(*) FILTER (raw IS NULL) AS null_count,
       count(raw) FILTER (CASE
           WHEN column_name LIKE '%count' THEN {counter(raw)} IS NULL
           WHEN column_name LIKE '%at' THEN {instant(raw)} IS NULL
           ELSE NOT regexp_full_match(raw, 'PT(\d{1,15}H)?(\d{1,15}M)?(\d{1,15}S)?')
       END) AS unreadable_count
FROM cells GROUP BY 1, 2, 3

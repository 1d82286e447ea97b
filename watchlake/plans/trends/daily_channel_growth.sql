-- uses: channel_readings
SELECT channel_id, snapshot_date, subscriber_count, view_count, video_count,
       snapshot_date - lag(snapshot_date) OVER series AS days_apart,
       subscriber_count - lag(subscriber_count) OVER series AS delta_subscribers,
       view_count - lag(view_count) OVER series AS delta_views,
       video_count - lag(video_count) OVER series AS delta_videos,
       delta_subscribers / nullif(lag(subscriber_count) OVER series, 0) / days_apart
           AS daily_growth_rate
FROM (
    SELECT *, ingested_at::DATE AS snapshot_date FROM channel_readings
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY channel_id, snapshot_date)
)
WINDOW series AS (PARTITION BY channel_id ORDER BY snapshot_date)

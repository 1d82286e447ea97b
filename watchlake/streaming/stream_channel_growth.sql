-- uses: mart_channel_growth
SELECT channel_id, ingested_at,
       lag(ingested_at) OVER (PARTITION BY channel_id ORDER BY ingested_at) AS prev_ingested_at,
       subscriber_count, delta_subscribers, view_count, delta_views
FROM mart_channel_growth

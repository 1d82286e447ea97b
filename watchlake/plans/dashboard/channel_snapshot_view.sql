-- uses: mart_channel_snapshot, dim_channel, mart_channel_growth
SELECT s.*, channel_handle, channel_country, channel_published_at,
       delta_subscribers, delta_views, rank_delta, movement, status_top5
FROM mart_channel_snapshot s
LEFT JOIN dim_channel USING (channel_id)
LEFT JOIN mart_channel_growth USING (client_id, channel_id, ingested_at)

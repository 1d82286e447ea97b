-- uses: current_channels, dim_channel, channel_video_metrics
SELECT client_id, channel_id, channel_title, ingested_at, rank, is_top5, is_owner,
       subscriber_count, view_count, video_count, engagement_rate, videos_per_week
FROM current_channels
LEFT JOIN dim_channel USING (channel_id)
LEFT JOIN channel_video_metrics USING (client_id, channel_id)

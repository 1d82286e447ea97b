-- uses: selection_channels, mart_channel_snapshot
SELECT selection_id, channel_id, channel_title, subscriber_count, engagement_rate, view_count,
       videos_per_week, is_highlight
FROM selection_channels JOIN mart_channel_snapshot USING (client_id, channel_id)
WHERE subscriber_count IS NOT NULL AND engagement_rate IS NOT NULL

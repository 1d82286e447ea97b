-- uses: selection_channels, mart_channel_snapshot
SELECT selection_id, metric, channel_id, channel_title, metric_value,
       row_number() OVER (
           PARTITION BY selection_id, metric ORDER BY metric_value DESC, channel_id
       ) AS position,
       is_highlight
FROM (
    SELECT * REPLACE (subscriber_count::DOUBLE AS subscriber_count)
    FROM selection_channels JOIN mart_channel_snapshot USING (client_id, channel_id)
) UNPIVOT (metric_value FOR metric IN (subscriber_count, engagement_rate, videos_per_week))

-- uses: selection_channels, fact_channel_stats, dim_channel
SELECT selection_id, channel_id, channel_title, ingested_at, subscriber_count, view_count, rank,
       CASE WHEN s.metric IN ('view_count', 'rank') THEN s.metric ELSE 'subscriber_count' END
           AS metric,
       CASE s.metric WHEN 'view_count' THEN view_count WHEN 'rank' THEN rank
            ELSE subscriber_count END AS metric_value
FROM selection_channels
JOIN dashboard_selections s USING (selection_id)
JOIN fact_channel_stats USING (client_id, channel_id)
LEFT JOIN dim_channel USING (channel_id)

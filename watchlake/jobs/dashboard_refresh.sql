-- uses: dim_client, current_channels, selection_channels, channel_history_view, latest_videos_view
WITH lists AS (
    SELECT client_id, count(*) AS channel_count,
           strftime(max(ingested_at), '%d/%m/%Y às %H:%M UTC') AS snapshot_text
    FROM current_channels GROUP BY client_id
), contents AS (
    SELECT selection_id, max(channel_id) FILTER (is_highlight) AS highlight,
           count(*) AS compared_channels,
           (SELECT count(DISTINCT ingested_at) FROM channel_history_view h
            WHERE h.selection_id = m.selection_id) AS history_snapshots,
           (SELECT count(*) FROM latest_videos_view v
            WHERE v.selection_id = m.selection_id) AS video_rows
    FROM selection_channels m GROUP BY selection_id
)
SELECT selection_id, client_name,
       CASE WHEN client_id IS NULL THEN 'unknown_client'
            WHEN channel_count IS NULL THEN 'no_snapshot' ELSE 'ok' END AS status,
       channel_count, snapshot_text, highlight AS highlight_channel_id, compared_channels,
       history_snapshots, video_rows
FROM dashboard_selections
LEFT JOIN dim_client USING (client_name)
LEFT JOIN lists USING (client_id)
LEFT JOIN contents USING (selection_id)

-- uses: channel_snapshot_view
SELECT client_id, channel_id, rank,
       channel_title || CASE WHEN is_owner THEN ' · seu canal' ELSE '' END AS channel_label,
       subscriber_count, delta_subscribers, delta_views,
       CASE movement WHEN 'subiu' THEN '↑ Subiu' WHEN 'desceu' THEN '↓ Desceu'
            WHEN 'estavel' THEN '→ Estável' WHEN 'novo' THEN '● Novo' ELSE '—' END
           AS movement_label,
       coalesce(upper(status_top5[1]) || status_top5[2:], '—') AS top5_label,
       engagement_rate, videos_per_week
FROM channel_snapshot_view

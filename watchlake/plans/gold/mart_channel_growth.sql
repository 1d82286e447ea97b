-- uses: fact_channel_stats
SELECT client_id, channel_id, ingested_at,
       subscriber_count, subscriber_count - lag(subscriber_count) OVER series AS delta_subscribers,
       view_count, view_count - lag(view_count) OVER series AS delta_views,
       rank, lag(rank) OVER series AS prev_rank, prev_rank - rank AS rank_delta,
       CASE WHEN prev_rank IS NULL THEN 'novo' WHEN rank IS NULL THEN NULL
            WHEN rank < prev_rank THEN 'subiu' WHEN rank > prev_rank THEN 'desceu'
            ELSE 'estavel' END AS movement,
       is_top5, lag(is_top5) OVER series AS was_top5,
       CASE WHEN prev_rank IS NULL THEN 'novo' WHEN rank IS NULL THEN NULL
            WHEN is_top5 AND was_top5 THEN 'permaneceu' WHEN is_top5 THEN 'entrou'
            WHEN was_top5 THEN 'saiu' ELSE 'fora' END AS status_top5
FROM fact_channel_stats
WINDOW series AS (PARTITION BY channel_id ORDER BY ingested_at)

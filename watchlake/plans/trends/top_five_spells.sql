-- uses: fact_channel_stats
SELECT client_id, channel_id, min(ingested_at) AS entered_at, max(ingested_at) AS last_in_at,
       left_at, count(*) AS snapshot_count, min(rank) AS best_rank
FROM (
    SELECT *, min(ingested_at) FILTER (is_top5 IS NOT TRUE) OVER (
        PARTITION BY channel_id ORDER BY ingested_at DESC
    ) AS left_at
    FROM fact_channel_stats
)
WHERE is_top5 GROUP BY client_id, channel_id, left_at

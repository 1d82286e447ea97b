-- uses: fact_channel_stats
-- The facts of the newest snapshot, each with its place in its client's rank order.
SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY rank NULLS LAST, channel_id) AS place
FROM fact_channel_stats
WHERE ingested_at = (SELECT max(ingested_at) FROM fact_channel_stats)

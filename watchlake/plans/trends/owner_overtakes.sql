-- uses: fact_channel_stats
SELECT client_id, o.channel_id AS owner_channel_id, r.channel_id AS rival_channel_id, ingested_at,
       lag(ingested_at) OVER meetings AS prev_ingested_at,
       CASE WHEN o.rank < r.rank THEN 'overtook' ELSE 'overtaken' END AS event,
       o.subscriber_count - r.subscriber_count AS subscriber_lead
FROM fact_channel_stats o JOIN fact_channel_stats r USING (client_id, ingested_at)
WHERE o.is_owner AND NOT r.is_owner AND o.rank IS NOT NULL AND r.rank IS NOT NULL
WINDOW meetings AS (PARTITION BY o.channel_id, r.channel_id ORDER BY ingested_at)
QUALIFY (o.rank < r.rank) <> lag(o.rank < r.rank) OVER meetings

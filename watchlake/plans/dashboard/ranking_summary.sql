-- uses: mart_channel_snapshot, fact_channel_stats
SELECT client_id, channel_id, rank, CASE WHEN is_top5 THEN '*' ELSE '' END AS top5_mark,
       channel_title, subscriber_count, engagement_rate, videos_per_week, is_owner,
       (SELECT count(DISTINCT ingested_at) FROM fact_channel_stats) AS history_snapshots
FROM mart_channel_snapshot

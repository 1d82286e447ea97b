-- uses: dim_client, dim_channel, dim_video, fact_channel_stats, fact_video_stats
-- uses: mart_channel_growth, mart_channel_snapshot
SELECT *, (sum(row_count) OVER ())::BIGINT AS gold_rows
FROM (
    SELECT 'fact_channel_stats' AS table_name, count(*) AS row_count,
           count(DISTINCT ingested_at) AS snapshot_count, max(ingested_at) AS data_latest_at
    FROM fact_channel_stats
    UNION ALL SELECT 'fact_video_stats', count(*), count(DISTINCT ingested_at), max(ingested_at)
    FROM fact_video_stats
    UNION ALL SELECT 'mart_channel_growth', count(*), count(DISTINCT ingested_at), max(ingested_at)
    FROM mart_channel_growth
    UNION ALL
    SELECT 'mart_channel_snapshot', count(*), count(DISTINCT ingested_at), max(ingested_at)
    FROM mart_channel_snapshot
    UNION ALL SELECT 'dim_client', count(*), NULL, NULL FROM dim_client
    UNION ALL SELECT 'dim_channel', count(*), NULL, NULL FROM dim_channel
    UNION ALL SELECT 'dim_video', count(*), NULL, NULL FROM dim_video
)

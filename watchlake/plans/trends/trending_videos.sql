-- uses: fact_video_stats
WITH facts AS (
    SELECT * FROM fact_video_stats WHERE client_id IS NOT NULL AND view_count IS NOT NULL
), gains AS (
    SELECT client_id, channel_id, video_id, b.ingested_at AS baseline_at, n.view_count,
           n.view_count - b.view_count AS views_gained,
           views_gained / ((epoch_us(n.ingested_at) - epoch_us(b.ingested_at)) / 3600e6)
               AS views_per_hour
    FROM facts n JOIN facts b USING (client_id, channel_id, video_id)
    WHERE n.ingested_at = (SELECT max(ingested_at) FROM facts)
      AND b.ingested_at <= n.ingested_at - INTERVAL 24 HOUR
    QUALIFY b.ingested_at = max(b.ingested_at) OVER (PARTITION BY client_id, channel_id, video_id)
)
SELECT client_id,
       row_number() OVER (
           PARTITION BY client_id ORDER BY views_per_hour DESC, video_id, channel_id
       ) AS position,
       * EXCLUDE (client_id)
FROM gains QUALIFY position <= 10

-- uses: silver_videos
SELECT * FROM silver_videos WHERE ingested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, ingested_at ORDER BY landing_id DESC) = 1

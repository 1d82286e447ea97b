-- uses: video_readings
SELECT * FROM video_readings
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY video_id)

-- uses: silver_videos, canonical_channels
SELECT * FROM (
    SELECT v.* REPLACE (coalesce(c.client_name, v.client_name) AS client_name)
    FROM silver_videos v
    LEFT JOIN (SELECT DISTINCT channel_id, client_name FROM canonical_channels) c USING (channel_id)
    WHERE ingested_at IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY client_name, channel_id, video_id, ingested_at ORDER BY landing_id DESC
) = 1

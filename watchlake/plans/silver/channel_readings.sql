-- uses: silver_channels
SELECT * FROM silver_channels WHERE ingested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id, ingested_at ORDER BY landing_id DESC) = 1

-- uses: channel_readings
SELECT channel_id, channel_handle, channel_title, channel_country, channel_published_at
FROM channel_readings
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY ingested_at) = 1

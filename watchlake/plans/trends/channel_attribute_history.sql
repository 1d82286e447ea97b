-- uses: channel_readings
SELECT channel_id, row_number() OVER series AS version_no, channel_title, channel_country,
       ingested_at AS valid_from, lead(ingested_at) OVER series AS valid_to,
       valid_to IS NULL AS is_current
FROM (
    SELECT * FROM channel_readings
    WINDOW readings AS (PARTITION BY channel_id ORDER BY ingested_at)
    QUALIFY row_number() OVER readings = 1
         OR channel_title IS DISTINCT FROM lag(channel_title) OVER readings
         OR channel_country IS DISTINCT FROM lag(channel_country) OVER readings
)
WINDOW series AS (PARTITION BY channel_id ORDER BY ingested_at)

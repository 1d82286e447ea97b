-- uses: channel_readings
SELECT theme,
       row_number() OVER (PARTITION BY theme ORDER BY subscriber_count DESC, channel_id)
           AS position,
       channel_id, channel_title, subscriber_count, view_count
FROM channel_readings
JOIN (SELECT DISTINCT theme, lower(ltrim(channel_handle, '@')) AS slug FROM channel_themes)
  ON slug = lower(ltrim(channel_handle, '@'))
WHERE theme IS NOT NULL AND subscriber_count IS NOT NULL
  AND ingested_at = (SELECT max(ingested_at) FROM channel_readings)
QUALIFY position <= 5

-- uses: channel_readings
SELECT channel_id, min(missed_at) AS first_missed_at, max(missed_at) AS last_missed_at,
       count(*) AS missed_snapshots, last_seen_at, back_at
FROM (
    SELECT channel_id, ingested_at AS last_seen_at,
           lead(ingested_at) OVER (PARTITION BY channel_id ORDER BY ingested_at) AS back_at
    FROM channel_readings
)
JOIN (SELECT DISTINCT ingested_at AS missed_at FROM channel_readings)
  ON missed_at > last_seen_at AND missed_at < coalesce(back_at, 'infinity')
GROUP BY channel_id, last_seen_at, back_at

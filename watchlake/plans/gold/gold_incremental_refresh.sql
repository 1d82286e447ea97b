-- uses: cleaned_channels
WITH earlier AS (
    SELECT landing_id FROM bronze_channels
    QUALIFY timezone('UTC', landed_at)::DATE < timezone('UTC', max(landed_at) OVER ())::DATE
), readings AS (
    SELECT * FROM (
        SELECT 'after' AS state, * FROM cleaned_channels
        UNION ALL SELECT 'before', * FROM cleaned_channels WHERE landing_id IN (FROM earlier)
    )
    WHERE ingested_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, channel_id, ingested_at ORDER BY landing_id DESC
    ) = 1
), canonical AS (
    SELECT * REPLACE (
        first_value(client_name) OVER newest_first AS client_name,
        first_value(is_owner) OVER newest_first AS is_owner
    )
    FROM readings WINDOW newest_first AS (PARTITION BY state, channel_id ORDER BY ingested_at DESC)
), facts AS (
    SELECT *, CASE WHEN subscriber_count IS NOT NULL THEN row_number() OVER (
        PARTITION BY state, client_name, ingested_at
        ORDER BY subscriber_count DESC NULLS LAST, landing_id
    ) END AS rank
    FROM canonical
)
SELECT channel_id, ingested_at, CASE WHEN b.state IS NULL THEN 'insert' ELSE 'update' END AS change,
       a.client_name, a.subscriber_count, a.view_count, a.video_count, a.rank, a.is_owner,
       b.client_name AS old_client_name, b.rank AS old_rank
FROM (FROM facts WHERE state = 'after') a
LEFT JOIN (FROM facts WHERE state = 'before') b USING (channel_id, ingested_at)
WHERE (a.client_name, a.subscriber_count, a.view_count, a.video_count, a.rank, a.is_owner)
      IS DISTINCT FROM
      (b.client_name, b.subscriber_count, b.view_count, b.video_count, b.rank, b.is_owner)

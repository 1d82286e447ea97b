-- uses: canonical_channels, dim_client
SELECT client_id, channel_id, ingested_at, subscriber_count, view_count, video_count,
       CASE WHEN subscriber_count IS NOT NULL THEN row_number() OVER (
           PARTITION BY client_id, ingested_at
           ORDER BY subscriber_count DESC NULLS LAST, landing_id
       ) END AS rank,
       rank <= 5 AS is_top5, is_owner
FROM canonical_channels JOIN dim_client USING (client_name)

-- uses: loaded_channels
SELECT client_name, is_owner, channel_handle, channel_id,
       regexp_replace(
           channel_title, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
       ) AS channel_title,
       {instant(channel_published_at)} AS channel_published_at,
       coalesce(upper(channel_country), 'UNKNOWN') AS channel_country,
       {counter(view_count)} AS view_count,
       {counter(subscriber_count)} AS subscriber_count,
       {counter(video_count)} AS video_count,
       uploads_playlist_id, {instant(ingested_at)} AS ingested_at, landing_id
FROM loaded_channels

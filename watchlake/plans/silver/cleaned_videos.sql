-- uses: loaded_videos
SELECT client_name, channel_id, channel_handle, video_id,
       regexp_replace(
           video_title, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
       ) AS video_title,
       {instant(video_published_at)} AS video_published_at,
       video_duration,
       CASE WHEN regexp_full_match(video_duration, 'PT(\d+H)?(\d+M)?(\d+S)?') THEN TRY_CAST(
           ('0' || regexp_extract(video_duration, '(\d+)H', 1))::HUGEINT * 3600
           + ('0' || regexp_extract(video_duration, '(\d+)M', 1))::HUGEINT * 60
           + ('0' || regexp_extract(video_duration, '(\d+)S', 1))::HUGEINT AS BIGINT
       ) END AS video_duration_seconds,
       video_definition,
       {counter(view_count)} AS view_count,
       {counter(like_count)} AS like_count,
       {counter(favorite_count)} AS favorite_count,
       {counter(comment_count)} AS comment_count,
       {instant(ingested_at)} AS ingested_at, landing_id
FROM loaded_videos

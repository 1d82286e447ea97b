-- uses: canonical_videos
SELECT video_id, channel_id, video_title, video_published_at, video_duration,
       video_duration_seconds, video_definition
FROM canonical_videos
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingested_at, landing_id) = 1

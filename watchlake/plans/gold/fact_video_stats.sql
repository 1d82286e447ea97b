-- uses: canonical_videos, dim_client
SELECT client_id, channel_id, video_id, ingested_at, view_count, like_count, favorite_count,
       comment_count
FROM canonical_videos LEFT JOIN dim_client USING (client_name)

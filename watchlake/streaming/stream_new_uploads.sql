-- uses: cleaned_videos
SELECT channel_id, video_id, video_title, video_published_at, ingested_at AS first_seen_at,
       floor((epoch_us(ingested_at) - epoch_us(video_published_at)) / 1e6)::BIGINT AS delay_seconds
FROM cleaned_videos WHERE ingested_at IS NOT NULL
QUALIFY video_published_at > min(ingested_at) OVER (PARTITION BY channel_id)
    AND row_number() OVER (
        PARTITION BY channel_id, video_id ORDER BY ingested_at, landing_id DESC
    ) = 1

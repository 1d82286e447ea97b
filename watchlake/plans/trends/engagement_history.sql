-- uses: video_readings
SELECT *, lag(engagement_rate) OVER (PARTITION BY channel_id ORDER BY ingested_at)
          AS prev_engagement_rate
FROM (
    SELECT channel_id, ingested_at, count(*) AS videos,
           coalesce((coalesce(sum(like_count), 0) + coalesce(sum(comment_count), 0))
                    / nullif(sum(view_count), 0), 0) AS engagement_rate,
           count(*) / greatest(
               date_sub('day', min(video_published_at), max(video_published_at)) / 7, 1
           ) AS videos_per_week
    FROM video_readings GROUP BY channel_id, ingested_at
)

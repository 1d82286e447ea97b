-- uses: newest_video_readings
SELECT channel_id,
       CASE WHEN video_duration_seconds <= 60 THEN 'short'
            WHEN video_duration_seconds <= 1200 THEN 'medium'
            WHEN video_duration_seconds > 1200 THEN 'long' ELSE 'unknown' END AS length_band,
       count(*) AS videos, median(view_count::DOUBLE) AS median_views,
       coalesce((coalesce(sum(like_count), 0) + coalesce(sum(comment_count), 0))
                / nullif(sum(view_count), 0), 0) AS engagement_rate
FROM newest_video_readings GROUP BY ALL

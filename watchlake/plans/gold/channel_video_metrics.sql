-- uses: canonical_videos, dim_client, fact_channel_stats
SELECT client_id, channel_id,
       round_even(CASE WHEN views = 0 THEN 0 ELSE reactions / views END * 100000, 0) / 100000
           AS engagement_rate,
       round_even(videos / greatest(days / 7, 1) * 100, 0) / 100 AS videos_per_week
FROM (
    SELECT client_id, channel_id, count(*) AS videos, coalesce(sum(view_count), 0) AS views,
           coalesce(sum(like_count), 0) + coalesce(sum(comment_count), 0) AS reactions,
           coalesce(date_sub('day', min(video_published_at), max(video_published_at)), 0) AS days
    FROM canonical_videos JOIN dim_client USING (client_name)
    WHERE ingested_at = (SELECT max(ingested_at) FROM fact_channel_stats)
    GROUP BY client_id, channel_id
)

-- uses: latest_videos_view
SELECT selection_id,
       row_number() OVER (
           PARTITION BY selection_id ORDER BY view_count DESC NULLS LAST, video_id, channel_id
       ) AS position,
       video_id, video_title, channel_id, channel_title, view_count, like_count, engagement_rate
FROM latest_videos_view JOIN dashboard_selections USING (selection_id)
QUALIFY position <= least(greatest(coalesce(top_n, 10), 5), 30)

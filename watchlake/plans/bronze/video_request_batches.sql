-- uses: playlist_video_ids
SELECT run_id, client_name, channel_handle, (position - 1) // 50 AS batch_no,
       count(*) AS id_count, string_agg(video_id, ',' ORDER BY position) AS video_ids
FROM playlist_video_ids GROUP BY ALL

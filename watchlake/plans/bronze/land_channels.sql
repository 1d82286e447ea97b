-- uses: task_results
SELECT run_id, file_key, client_name, is_owner, channel_handle, channel_id,
       item ->> '$.snippet.title' AS channel_title,
       item ->> '$.snippet.publishedAt' AS channel_published_at,
       item ->> '$.snippet.country' AS channel_country,
       item ->> '$.statistics.viewCount' AS view_count,
       item ->> '$.statistics.subscriberCount' AS subscriber_count,
       item ->> '$.statistics.videoCount' AS video_count,
       uploads_playlist_id, ingested_at
FROM task_results WHERE channel_result = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY run_id, file_key ORDER BY channel_handle DESC, client_name DESC, task_no DESC
) = 1

-- uses: task_results, final_answers, playlist_video_ids
WITH files AS (
    SELECT * FROM task_results WHERE video_result = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, file_key ORDER BY channel_handle DESC, client_name DESC
    ) = 1
), returned AS (
    SELECT *, video ->> 'id' AS video_id
    FROM (
        SELECT run_id, client_name, channel_handle, page_no AS lot_no,
               unnest(reply -> '$.items[*]') AS video,
               generate_subscripts(json_extract(reply, '$.items[*]'), 1) AS item_no
        FROM final_answers WHERE endpoint = 'videos.list'
    )
)
SELECT run_id, file_key,
       row_number() OVER (PARTITION BY run_id, file_key ORDER BY lot_no, item_no) AS row_no,
       client_name, channel_id, channel_handle, video_id,
       video ->> '$.snippet.title' AS video_title,
       video ->> '$.snippet.publishedAt' AS video_published_at,
       video ->> '$.contentDetails.duration' AS video_duration,
       video ->> '$.contentDetails.definition' AS video_definition,
       video ->> '$.statistics.viewCount' AS view_count,
       video ->> '$.statistics.likeCount' AS like_count,
       video ->> '$.statistics.favoriteCount' AS favorite_count,
       video ->> '$.statistics.commentCount' AS comment_count,
       ingested_at
FROM files
JOIN returned USING (run_id, client_name, channel_handle)
JOIN playlist_video_ids USING (run_id, client_name, channel_handle, video_id)

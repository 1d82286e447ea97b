-- uses: watchlist_tasks, final_answers, playlist_pages
-- Each task with its two results and the first item of its channel answer.
WITH channels AS (
    SELECT run_id, client_name, channel_handle, good, reply -> '$.items[0]' AS item
    FROM final_answers WHERE endpoint = 'channels.list' AND page_no = 0 AND good
), playlists AS (
    SELECT DISTINCT run_id, client_name, channel_handle, true AS complete FROM playlist_pages
), lots AS (
    SELECT run_id, client_name, channel_handle, bool_and(good) AS all_good
    FROM final_answers WHERE endpoint = 'videos.list' GROUP BY ALL
)
SELECT t.*, ingested_at, item, item ->> 'id' AS channel_id,
       item ->> '$.contentDetails.relatedPlaylists.uploads' AS uploads_playlist_id,
       CASE WHEN good IS NULL THEN 'call_failed'
            WHEN channel_id IS NULL THEN 'not_found'
            ELSE 'ok' END AS channel_result,
       CASE WHEN channel_result <> 'ok' THEN NULL
            WHEN coalesce(uploads_playlist_id, '') = '' THEN 'no_playlist'
            WHEN complete IS NULL OR NOT all_good THEN 'failed'
            ELSE 'ok' END AS video_result
FROM watchlist_tasks t
JOIN pending_runs USING (run_id)
LEFT JOIN channels USING (run_id, client_name, channel_handle)
LEFT JOIN playlists USING (run_id, client_name, channel_handle)
LEFT JOIN lots USING (run_id, client_name, channel_handle)

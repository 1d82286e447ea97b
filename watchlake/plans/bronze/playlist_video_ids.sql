-- uses: playlist_pages
WITH items AS (
    SELECT run_id, client_name, channel_handle, page_no,
           unnest(ids) AS video_id, generate_subscripts(ids, 1) AS item_no
    FROM (
        SELECT *, json_extract_string(reply, '$.items[*].contentDetails.videoId') AS ids
        FROM playlist_pages
    )
), firsts AS (
    SELECT * FROM items WHERE video_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY run_id, client_name, channel_handle, video_id ORDER BY page_no, item_no
    ) = 1
)
SELECT run_id, client_name, channel_handle, video_id,
       row_number() OVER (
           PARTITION BY run_id, client_name, channel_handle ORDER BY page_no, item_no
       ) AS position,
       page_no
FROM firsts

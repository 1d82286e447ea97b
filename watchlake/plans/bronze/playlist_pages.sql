-- uses: final_answers
-- The needed pages of each playlist that has a good answer for all of them.
WITH pages AS (
    SELECT * FROM final_answers WHERE endpoint = 'playlistItems.list' AND good
), needs AS (
    SELECT run_id, client_name, channel_handle,
           CASE WHEN (reply ->> 'nextPageToken') <> '' THEN 2 ELSE 1 END AS needed
    FROM pages WHERE page_no = 0
)
SELECT pages.* FROM pages JOIN needs USING (run_id, client_name, channel_handle)
WHERE page_no >= 0 AND page_no < needed
QUALIFY count(*) OVER (PARTITION BY run_id, client_name, channel_handle) = needed

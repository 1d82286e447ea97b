-- uses: cleaned_videos
WITH batch AS (
    SELECT landing_id FROM bronze_videos
    QUALIFY timezone('UTC', landed_at)::DATE = timezone('UTC', max(landed_at) OVER ())::DATE
), keyed AS (
    SELECT ingested_at, max(landing_id) AS winner, arg_max_null(view_count, landing_id) AS views,
           max(landing_id) FILTER (landing_id NOT IN (FROM batch)) AS stored
    FROM cleaned_videos GROUP BY client_name, video_id, ingested_at
)
SELECT ingested_at, count(stored) AS rows_before, count(*) FILTER (stored IS NULL) AS inserted,
       count(*) FILTER (winner > stored) AS replaced, count(*) AS rows_after,
       TRY_CAST(coalesce(sum(views), 0) AS BIGINT) AS views_after
FROM keyed GROUP BY ingested_at

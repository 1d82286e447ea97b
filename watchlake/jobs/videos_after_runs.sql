-- uses: land_videos
-- The imported raw video rows, followed by those that the pending runs land.
SELECT * FROM bronze_videos
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(landing_id), 0) FROM bronze_videos)
          + row_number() OVER (ORDER BY run_id, file_key, row_no) AS landing_id
FROM land_videos

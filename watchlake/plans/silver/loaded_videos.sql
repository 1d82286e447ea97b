-- The raw video rows that a history is made of.
SELECT * FROM bronze_videos

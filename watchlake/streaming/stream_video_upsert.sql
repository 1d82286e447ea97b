-- uses: silver_videos
SELECT * FROM silver_videos

-- uses: channels_after_runs as loaded_channels, videos_after_runs as loaded_videos
-- uses: mart_channel_snapshot
SELECT * FROM mart_channel_snapshot

-- uses: collection_outcomes
-- The rows of run_record, without the wording of their error messages.
WITH stages AS (
    SELECT run_id, count(task_no) AS requested_channels,
           count(*) FILTER (channel_result = 'ok') AS successful_channels,
           requested_channels - successful_channels AS failed_channels,
           count(*) FILTER (video_result IN ('ok', 'no_playlist')) AS successful_video_channels,
           count(*) FILTER (video_result = 'failed') AS failed_video_channels
    FROM pending_runs LEFT JOIN collection_outcomes USING (run_id) GROUP BY run_id
), calls AS (
    SELECT run_id, count(DISTINCT response_id) AS api_calls,
           count(DISTINCT response_id) FILTER (error_type IS NOT NULL) AS api_errors
    FROM pending_runs LEFT JOIN api_responses USING (run_id) GROUP BY run_id
), tallies AS (
    SELECT *, failed_channels + failed_video_channels AS stage_errors,
           stage_errors + api_errors + (successful_channels = 0)::INT AS total_errors
    FROM stages JOIN calls USING (run_id)
)
SELECT run_id,
       CASE WHEN successful_channels = 0 THEN 'error'
            WHEN total_errors = 0 THEN 'success' ELSE 'partial' END AS status,
       round_even((epoch_us(finished_at) - epoch_us(started_at)) / 1000, 0) / 1000
           AS duration_seconds,
       tallies.* EXCLUDE (run_id)
FROM pending_runs JOIN tallies USING (run_id)

-- uses: last_run_records
SELECT row_number() OVER (ORDER BY finished_at DESC NULLS LAST, record_id DESC) AS position,
       run_id, finished_at, status, duration_seconds, requested_channels, successful_channels,
       failed_channels, api_calls, api_errors, gold_rows, error_message
FROM last_run_records QUALIFY position <= 20

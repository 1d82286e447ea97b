-- uses: typed_calls
SELECT date_trunc('hour', called_at) AS hour_start, endpoint, count(*) AS calls,
       count(*) FILTER (status = 'error') AS errors, errors / calls AS error_rate,
       avg(duration_ms) AS mean_duration_ms, max(duration_ms) AS max_duration_ms
FROM typed_calls WHERE called_at IS NOT NULL GROUP BY hour_start, endpoint

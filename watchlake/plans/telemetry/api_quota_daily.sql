SELECT moment::DATE AS call_date, endpoint, count(*) AS calls,
       count(*) FILTER (status = 'error') AS errors,
       count(*) FILTER (status = 'error' AND http_status = 403) AS quota_errors,
       count(DISTINCT resource) AS resources,
       min(moment) FILTER (status = 'error' AND http_status = 403) AS first_quota_error_at,
       avg(duration_ms) AS mean_duration_ms
FROM (SELECT DISTINCT *, {instant(called_at)} AS moment FROM api_calls)
WHERE moment IS NOT NULL
GROUP BY GROUPING SETS ((call_date, endpoint), (call_date))

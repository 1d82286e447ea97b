-- uses: last_run_records
WITH runs AS (
    SELECT run_id, record_id, started_at, coalesce(logged, 0) AS logged_calls,
           r.api_calls AS recorded_calls
    FROM last_run_records r
    FULL JOIN (SELECT run_id, count(*) AS logged FROM api_calls GROUP BY run_id) USING (run_id)
)
SELECT run_id, finding, logged_calls, recorded_calls
FROM (
    SELECT *, 'no_record' AS finding FROM runs WHERE record_id IS NULL
    UNION ALL SELECT *, 'calls_missing' FROM runs WHERE logged_calls < recorded_calls
    UNION ALL SELECT *, 'calls_extra' FROM runs WHERE logged_calls > recorded_calls
    UNION ALL SELECT *, 'bad_run_id' FROM runs
    WHERE record_id IS NOT NULL
      AND regexp_full_match(run_id, strftime(started_at, '%Y%m%dT%H%M%S') || '-[0-9a-f]{8}')
          IS NOT TRUE
)

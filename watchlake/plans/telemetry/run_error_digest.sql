SELECT run_id, coalesce(errors, 0) AS error_count, left(whole, 4000) AS error_message,
       coalesce(length(whole) > 4000, false) AS is_cut
FROM pending_runs
LEFT JOIN (
    SELECT run_id, count(*) AS errors,
           string_agg(resource || ': ' || left(coalesce(error_message, ''), 1900), ' | '
                      ORDER BY finished_at, response_id) AS whole
    FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
    WHERE error_type IS NOT NULL GROUP BY run_id
) USING (run_id)

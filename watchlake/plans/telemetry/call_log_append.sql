-- uses: typed_calls
SELECT * FROM typed_calls
UNION ALL
SELECT run_id, timezone('UTC', called_at), timezone('UTC', finished_at), endpoint, resource,
       CASE WHEN error_type IS NULL THEN 'success' ELSE 'error' END,
       round_even((epoch_us(finished_at) - epoch_us(called_at)) / 10, 0) / 100,
       CASE WHEN error_type IS NULL THEN 200 ELSE http_status END, error_type,
       CASE WHEN error_type IS NOT NULL THEN left(error_message, 2000) END
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)

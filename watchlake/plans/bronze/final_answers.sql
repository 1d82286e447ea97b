-- The last try of each request.
SELECT run_id, client_name, channel_handle, endpoint, page_no, TRY_CAST(body AS JSON) AS reply,
       error_type IS NULL AND coalesce(json_type(reply) = 'OBJECT', false) AS good
FROM api_responses
QUALIFY row_number() OVER (
    PARTITION BY run_id, client_name, channel_handle, endpoint, page_no ORDER BY response_id DESC
) = 1

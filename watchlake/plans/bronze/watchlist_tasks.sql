-- uses: watchlist_clients, watchlist_validate
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY client_no, handle_no) AS task_no,
       client_name, channel_handle, coalesce(channel_handle = own_handle, false) AS is_owner,
       lower(ltrim(channel_handle, '@')) AS slug,
       client_name || '__' || slug || '.parquet' AS file_key
FROM (
    SELECT *, unnest(handles) AS channel_handle, generate_subscripts(handles, 1) AS handle_no
    FROM watchlist_clients
    WHERE run_id IN (SELECT run_id FROM watchlist_validate WHERE verdict = 'ok')
)

-- The entries of each readable watchlist, in file order.
SELECT run_id, client_no, entry ->> 'cliente' AS client_name, entry ->> 'meu_canal' AS own_handle,
       coalesce(json_extract_string(entry, '$.canais[*]'), []) AS handles
FROM (
    SELECT run_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS client_no
    FROM (
        SELECT run_id, json_extract(TRY_CAST(watchlist AS JSON), '$.clientes[*]') AS entries
        FROM pending_runs
    )
)

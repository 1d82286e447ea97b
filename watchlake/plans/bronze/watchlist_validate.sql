-- uses: watchlist_clients
WITH files AS (
    SELECT *, coalesce(json_type(TRY_CAST(watchlist AS JSON)) = 'OBJECT', false) AS readable
    FROM pending_runs
), totals AS (
    SELECT run_id, count(*) AS clients, sum(len(handles))::BIGINT AS handles
    FROM watchlist_clients GROUP BY run_id
), offenders AS (
    SELECT * FROM watchlist_clients
    WHERE client_name IS NULL OR len(handles) NOT BETWEEN 1 AND 10
       OR list_count(handles) < len(handles)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY client_no) = 1
)
SELECT run_id,
       CASE WHEN watchlist IS NULL THEN 'missing'
            WHEN NOT readable THEN 'unreadable'
            WHEN o.client_no IS NOT NULL THEN 'bad_client'
            ELSE 'ok' END AS verdict,
       CASE WHEN readable THEN coalesce(t.clients, 0) END AS client_count,
       CASE WHEN readable THEN coalesce(t.handles, 0) END AS handle_count,
       o.client_no AS bad_client_no, o.client_name AS bad_client_name,
       len(o.handles) AS bad_client_size
FROM files LEFT JOIN totals t USING (run_id) LEFT JOIN offenders o USING (run_id)

WITH attempts AS (
    SELECT endpoint, resource, run_id, bool_or(status = 'error') AS failed,
           row_number() OVER (PARTITION BY endpoint, resource ORDER BY run_id DESC) AS from_end
    FROM api_calls GROUP BY endpoint, resource, run_id
), failures AS (
    SELECT *, from_end + row_number() OVER (PARTITION BY endpoint, resource ORDER BY run_id)
              AS streak
    FROM attempts WHERE failed
)
SELECT endpoint, resource, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(*) AS run_count, min(from_end) = 1 AS is_open
FROM failures GROUP BY endpoint, resource, streak HAVING count(*) >= 2

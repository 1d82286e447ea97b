-- uses: last_run_records
SELECT *, coalesce(strftime(last_data_at, '%d/%m/%Y %H:%M:%S UTC'), '—') AS last_data_text
FROM (
    SELECT run_id, status,
           CASE status WHEN 'success' THEN 'Sucesso' WHEN 'partial' THEN 'Parcial'
                WHEN 'error' THEN 'Erro' ELSE status END AS status_label,
           finished_at, duration_seconds, api_calls, api_errors, successful_channels,
           requested_channels,
           coalesce((
               SELECT data_latest_at FROM last_run_records
               WHERE status IN ('success', 'partial') AND data_latest_at IS NOT NULL
               ORDER BY finished_at DESC NULLS LAST, record_id DESC LIMIT 1
           ), data_latest_at) AS last_data_at
    FROM last_run_records ORDER BY finished_at DESC NULLS LAST, record_id DESC LIMIT 1
)

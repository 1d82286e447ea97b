-- uses: run_health
SELECT run_id, status_label,
       coalesce(strftime(finished_at, '%d/%m/%Y %H:%M:%S UTC'), '—') AS finished_text,
       coalesce(printf('%.1fs', duration_seconds), '—') AS duration_text,
       coalesce(printf('%d (%d erros)', api_calls, api_errors), '—') AS calls_text,
       coalesce(successful_channels || '/' || requested_channels, '—') AS channels_text,
       last_data_text
FROM run_health

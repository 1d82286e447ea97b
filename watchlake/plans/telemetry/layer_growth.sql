SELECT captured_at, layer, table_name, file_count, row_count,
       row_count - lag(row_count) OVER (
           PARTITION BY layer, table_name ORDER BY {instant(captured_at)} NULLS FIRST, capture_id
       ) AS row_delta
FROM (FROM layer_captures QUALIFY capture_id = max(capture_id) OVER (PARTITION BY captured_at))

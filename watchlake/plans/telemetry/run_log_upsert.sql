-- uses: last_run_records
SELECT * EXCLUDE (record_id) FROM last_run_records

SELECT * REPLACE (
    {instant(started_at)} AS started_at,
    {instant(finished_at)} AS finished_at,
    {instant(ingested_at)} AS ingested_at,
    {instant(data_latest_at)} AS data_latest_at
)
FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY record_id DESC) = 1

-- uses: silver_channels
SELECT *,
       lag(rank) OVER (PARTITION BY client_name, channel_id ORDER BY ingested_at) AS prev_rank,
       CASE WHEN prev_rank IS NULL THEN 'novo' WHEN rank IS NULL THEN NULL
            WHEN rank <= 5 AND prev_rank <= 5 THEN 'permaneceu' WHEN rank <= 5 THEN 'entrou'
            WHEN prev_rank <= 5 THEN 'saiu' ELSE 'fora' END AS status_top5
FROM (
    SELECT client_name, channel_id, ingested_at, subscriber_count,
           CASE WHEN subscriber_count IS NOT NULL THEN row_number() OVER (
               PARTITION BY client_name, ingested_at
               ORDER BY subscriber_count DESC NULLS LAST, landing_id
           ) END AS rank
    FROM silver_channels WHERE ingested_at IS NOT NULL
)

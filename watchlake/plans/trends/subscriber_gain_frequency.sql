-- uses: channel_readings
SELECT channel_id, count(*) AS intervals, count(*) FILTER (gain > 0) AS gain_intervals,
       count(*) FILTER (gain < 0) AS loss_intervals, sum(gain)::BIGINT AS net_gain,
       net_gain / (sum(micros) / 86400e6) AS subscribers_per_day,
       max(ingested_at) FILTER (gain > 0) AS last_gain_at
FROM (
    SELECT *, subscriber_count - lag(subscriber_count) OVER series AS gain,
           epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER series) AS micros
    FROM channel_readings WHERE subscriber_count IS NOT NULL
    WINDOW series AS (PARTITION BY channel_id ORDER BY ingested_at)
)
WHERE gain IS NOT NULL GROUP BY channel_id

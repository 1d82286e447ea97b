-- uses: channel_readings
SELECT channel_id, count(*) AS readings, regr_slope(subscriber_count, days) AS subscribers_per_day,
       max(ingested_at) + INTERVAL 30 DAY AS forecast_at,
       greatest(avg(subscriber_count) + subscribers_per_day * (max(days) + 30 - avg(days)), 0)
           AS forecast_subscribers
FROM (
    SELECT *, (epoch_us(ingested_at) - epoch_us(min(ingested_at) OVER (PARTITION BY channel_id)))
              / 86400e6 AS days
    FROM channel_readings WHERE subscriber_count IS NOT NULL
)
GROUP BY channel_id HAVING count(*) >= 2

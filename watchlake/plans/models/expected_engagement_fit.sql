-- uses: mart_channel_snapshot
SELECT channel_id, subscriber_count, engagement_rate,
       CASE WHEN count(DISTINCT subscriber_count) OVER () = 1 THEN 0
            ELSE regr_slope(engagement_rate, log10(subscriber_count)) OVER () END AS slope,
       avg(engagement_rate) OVER () - slope * avg(log10(subscriber_count)) OVER () AS intercept,
       intercept + slope * log10(subscriber_count) AS expected_rate,
       engagement_rate - expected_rate > 1e-9 AS above_expected
FROM mart_channel_snapshot WHERE subscriber_count > 0 AND engagement_rate IS NOT NULL

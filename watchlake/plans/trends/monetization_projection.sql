-- uses: channel_readings, newest_video_readings
WITH timed AS (
    SELECT *, (epoch_us(ingested_at) - epoch_us(min(ingested_at) OVER (PARTITION BY channel_id)))
              / 86400e6 AS days
    FROM channel_readings
), paces AS (
    SELECT channel_id, arg_max(subscriber_count, ingested_at) AS subscribers,
           max(ingested_at) FILTER (subscriber_count IS NOT NULL) AS last_at,
           CASE WHEN count(subscriber_count) > 1 THEN regr_slope(subscriber_count, days) END
               AS subscribers_per_day,
           CASE WHEN count(view_count) > 1 THEN greatest(regr_slope(view_count, days), 0) END
               AS views_per_day
    FROM timed GROUP BY channel_id
), lengths AS (
    SELECT channel_id, sum(view_count::DOUBLE * video_duration_seconds) / sum(view_count) AS seconds
    FROM newest_video_readings
    WHERE view_count > 0 AND video_duration_seconds IS NOT NULL GROUP BY channel_id
), reports AS (
    SELECT * FROM channel_earnings
    QUALIFY row_number() OVER (PARTITION BY channel_id, week_end ORDER BY report_id DESC) = 1
        AND dense_rank() OVER (PARTITION BY channel_id ORDER BY week_end DESC) <= 52
), rates AS (
    SELECT channel_id,
           60 * sum(watch_minutes) / sum(views) FILTER (watch_minutes IS NOT NULL) AS watched,
           sum(revenue_cents) / sum(views) FILTER (revenue_cents IS NOT NULL) AS cents
    FROM reports WHERE views > 0 GROUP BY channel_id
), waits AS (
    SELECT *, views_per_day * 365 * coalesce(watched, seconds * 0.4) / 3600 AS hours,
           CASE WHEN hours > 0 AND subscribers_per_day IS NOT NULL
                THEN greatest(subscribers, 1000, greatest(subscribers, 1) * 4000e0 / hours) END
               AS needed,
           CASE WHEN needed = subscribers THEN 0
                WHEN subscribers_per_day > 1e-6
                THEN (needed - subscribers) / subscribers_per_day END AS wait
    FROM paces LEFT JOIN lengths USING (channel_id) LEFT JOIN rates USING (channel_id)
)
SELECT channel_id,
       CASE WHEN subscribers_per_day IS NULL OR hours IS NULL THEN 'unknown'
            WHEN wait = 0 THEN 'eligible' WHEN wait <= 3650 THEN 'projected'
            ELSE 'not_on_track' END AS status,
       subscribers AS subscriber_count, subscribers_per_day, views_per_day,
       hours AS yearly_watch_hours, wait AS days_to_entry,
       CASE WHEN wait <= 2500000 THEN last_at + to_days(ceil(round(wait, 6))::INT) END
           AS eligible_at,
       CASE WHEN wait IS NOT NULL
            THEN views_per_day * needed / greatest(subscribers, 1) * 30
                 * greatest(coalesce(cents, 0.2), 0) END AS monthly_revenue_cents
FROM waits

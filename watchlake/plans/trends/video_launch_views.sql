-- uses: video_readings
WITH targets AS (
    SELECT video_id, age_days, channel_id, video_published_at,
           epoch_us(video_published_at) + age_days * 86400000000 AS target
    FROM (
        SELECT * FROM video_readings
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingested_at) = 1
    ), (SELECT unnest([1, 3, 7])::BIGINT AS age_days)
), counts AS (
    SELECT video_id, epoch_us(ingested_at) AS moment, view_count::DOUBLE AS views
    FROM video_readings WHERE view_count IS NOT NULL
), launches AS (
    SELECT t.* EXCLUDE (target),
           a.views + (b.views - a.views) * (target - a.moment) / greatest(b.moment - a.moment, 1)
               AS views
    FROM targets t
    ASOF JOIN counts a ON a.video_id = t.video_id AND target >= a.moment
    ASOF JOIN counts b ON b.video_id = t.video_id AND target <= b.moment
)
SELECT *, median(views) OVER (PARTITION BY channel_id, age_days) AS channel_median,
       views / nullif(channel_median, 0) AS relative_views
FROM launches

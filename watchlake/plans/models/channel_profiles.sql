-- uses: mart_channel_snapshot
SELECT channel_id, subscriber_count, is_owner,
       coalesce((s - avg(s) OVER ()) / nullif(stddev_pop(s) OVER (), 0), 0) AS size_z,
       coalesce((e - avg(e) OVER ()) / nullif(stddev_pop(e) OVER (), 0), 0) AS engagement_z,
       coalesce((c - avg(c) OVER ()) / nullif(stddev_pop(c) OVER (), 0), 0) AS cadence_z
FROM (
    SELECT *, ln(subscriber_count) AS s, ln(engagement_rate) AS e, ln(videos_per_week) AS c
    FROM mart_channel_snapshot
    WHERE subscriber_count > 0 AND engagement_rate > 0 AND videos_per_week > 0
)

-- uses: mart_channel_snapshot
SELECT client_id, s.channel_id, l.channel_id AS leader_channel_id, l.channel_title AS leader_title,
       s.channel_id IS NOT DISTINCT FROM l.channel_id AS is_leader,
       l.subscriber_count - s.subscriber_count AS subscriber_gap,
       median(s.engagement_rate) OVER (PARTITION BY client_id) AS engagement_median,
       CASE WHEN s.engagement_rate >= engagement_median THEN 'acima'
            WHEN s.engagement_rate < engagement_median THEN 'abaixo' END AS engagement_position
FROM mart_channel_snapshot s
LEFT JOIN (FROM mart_channel_snapshot WHERE rank = 1) l USING (client_id)

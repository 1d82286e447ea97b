-- uses: channel_profiles
SELECT channel_id,
       row_number() OVER (PARTITION BY channel_id ORDER BY distance, model_channel_id) AS position,
       model_channel_id, distance
FROM (
    SELECT o.channel_id, m.channel_id AS model_channel_id,
           sqrt((o.size_z - m.size_z) ** 2 + (o.engagement_z - m.engagement_z) ** 2
                + (o.cadence_z - m.cadence_z) ** 2) AS distance
    FROM channel_profiles o JOIN channel_profiles m ON m.subscriber_count >= 2 * o.subscriber_count
    WHERE o.is_owner
)
QUALIFY position <= 3

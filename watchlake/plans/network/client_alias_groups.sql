WITH RECURSIVE owned AS (
    SELECT DISTINCT client_name, channel_id FROM bronze_channels WHERE is_owner
), links AS (
    SELECT DISTINCT a.client_name AS near, b.client_name AS far
    FROM owned a JOIN owned b USING (channel_id)
), reach(client_name, other) AS (
    SELECT client_name, client_name FROM bronze_channels
    UNION SELECT client_name, far FROM reach JOIN links ON other = near
)
SELECT client_name, min(other) AS group_name, count(*) AS group_size
FROM reach GROUP BY client_name

WITH RECURSIVE listed AS (
    SELECT DISTINCT client_name, channel_id FROM bronze_channels
), links AS (
    SELECT DISTINCT a.client_name AS near, b.client_name AS far
    FROM listed a JOIN listed b USING (channel_id)
), reach(client_name, other) AS (
    SELECT client_name, client_name FROM listed
    UNION SELECT client_name, far FROM reach JOIN links ON other = near
), marked AS (
    SELECT * FROM listed
    JOIN (SELECT client_name, min(other) AS market FROM reach GROUP BY ALL) USING (client_name)
)
SELECT DISTINCT channel_id, group_id, group_channels, group_clients
FROM marked JOIN (
    SELECT market, min(channel_id) AS group_id, count(DISTINCT channel_id) AS group_channels,
           count(DISTINCT client_name) AS group_clients
    FROM marked GROUP BY market
) USING (market)

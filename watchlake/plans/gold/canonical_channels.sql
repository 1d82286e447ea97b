-- uses: channel_readings
SELECT * REPLACE (
           first_value(client_name) OVER newest_first AS client_name,
           first_value(is_owner) OVER newest_first AS is_owner
       ),
       r.client_name AS listed_client
FROM channel_readings r
WINDOW newest_first AS (PARTITION BY channel_id ORDER BY ingested_at DESC)

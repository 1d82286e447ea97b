-- uses: canonical_channels
SELECT row_number() OVER (ORDER BY client_name) AS client_id, client_name,
       first(channel_handle ORDER BY ingested_at, landing_id) FILTER (is_owner) AS owner_handle
FROM canonical_channels GROUP BY client_name

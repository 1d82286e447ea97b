-- uses: land_channels
-- The imported raw channel rows, followed by those that the pending runs land.
SELECT * FROM bronze_channels
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(landing_id), 0) FROM bronze_channels)
          + row_number() OVER (ORDER BY run_id, file_key) AS landing_id
FROM land_channels

-- The raw channel rows that a history is made of.
SELECT * FROM bronze_channels

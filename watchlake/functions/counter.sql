CASE WHEN regexp_full_match($value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
      AND TRY_CAST($value AS DECIMAL(38, 18)) = trunc(TRY_CAST($value AS DECIMAL(38, 18)))
     THEN TRY_CAST(TRY_CAST($value AS DECIMAL(38, 18)) AS BIGINT)
END

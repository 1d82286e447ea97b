CASE WHEN regexp_full_match($value, '\s*\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?\s*')
     THEN TRY_CAST($value AS TIMESTAMP)
     WHEN regexp_full_match($value, '\s*\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)\s*')
     THEN timezone('UTC', TRY_CAST($value AS TIMESTAMPTZ))
END

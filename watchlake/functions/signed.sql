CASE WHEN $value < 0 THEN '-' ELSE '+' END || replace(format('{:,}', abs($value)), ',', '.')

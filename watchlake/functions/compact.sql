coalesce(replace(CASE WHEN abs($value) >= 1e9 THEN printf('%.1f bi', $value / 1e9)
                      WHEN abs($value) >= 1e6 THEN printf('%.1f mi', $value / 1e6)
                      WHEN abs($value) >= 1e3 THEN printf('%.1f mil', $value / 1e3)
                      ELSE $value::VARCHAR END, '.0', ''), '—')

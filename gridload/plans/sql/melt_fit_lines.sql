SELECT * FROM pair_lines UNPIVOT INCLUDE NULLS (value FOR variable IN (x, vt_fit, nema_fit))

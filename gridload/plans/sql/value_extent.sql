SELECT min(t_f) AS lo, max(t_f) AS hi FROM selected

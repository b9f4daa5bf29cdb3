SELECT location, date_trunc('month', day)::DATE AS month, count(*) AS n_cells,
       CASE WHEN max(t_f) - min(t_f) >= 1e-9 AND max(lmp) - min(lmp) >= 1e-9
            THEN corr(t_f, lmp) END AS correlation
FROM cells
WHERE t_f IS NOT NULL AND lmp IS NOT NULL
GROUP BY ALL

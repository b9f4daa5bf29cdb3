SELECT location, day, hour,
       count(t_f) AS n_t_f, avg(t_f) AS t_f, count(lmp) AS n_lmp, avg(lmp) AS lmp
FROM clean_readings
WHERE day IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL

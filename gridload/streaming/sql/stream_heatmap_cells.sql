SELECT location, day, hour,
       count(t_f) AS n_t_f, avg(t_f) AS mean_t_f, count(lmp) AS n_lmp, avg(lmp) AS mean_lmp
FROM messages
WHERE day IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL
HAVING n_t_f + n_lmp > 0

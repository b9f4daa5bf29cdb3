SELECT location, 't_f' AS measure, day, hour, n_t_f AS n_values, t_f AS mean_value
FROM cells WHERE n_t_f > 0
UNION ALL
SELECT location, 'lmp', day, hour, n_lmp, lmp FROM cells WHERE n_lmp > 0

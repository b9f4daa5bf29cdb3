SELECT request_id, hour, avg(t_f) AS mean_t_f, avg(lmp) AS mean_lmp
FROM valid_requests JOIN cells ON location = right_location AND day BETWEEN first_day AND last_day
WHERE n_t_f + n_lmp > 0
GROUP BY ALL

SELECT *, row_number() OVER (PARTITION BY location ORDER BY peak DESC, hour_start)::INT AS peak_rank
FROM (SELECT location, date_trunc('hour', datetime_hourly) AS hour_start, max(energy) AS peak,
             avg(t_f) AS mean_t_f, avg(lmp) AS mean_lmp
      FROM selected
      WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL
      GROUP BY ALL)
WHERE peak IS NOT NULL
QUALIFY peak_rank <= 10

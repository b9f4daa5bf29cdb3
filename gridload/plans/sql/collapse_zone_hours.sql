SELECT location, date_trunc('hour', datetime_hourly) AS hour_start, count(*) AS n_reports,
       avg(energy) AS energy, avg(energy_normalized) AS energy_normalized, avg(t_f) AS t_f,
       avg(lmp) AS lmp, avg(total_lmp) AS total_lmp
FROM (SELECT DISTINCT * FROM clean_readings)
WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL
GROUP BY ALL

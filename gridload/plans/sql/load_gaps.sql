SELECT location, hour_start + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour_start, next_hour) - 1 AS n_hours
FROM (SELECT *, lead(hour_start) OVER (PARTITION BY location ORDER BY hour_start) AS next_hour
      FROM hourly_loads)
WHERE n_hours > 0

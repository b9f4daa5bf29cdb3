SELECT location, date_trunc('hour', datetime_hourly) AS hour_start, avg(energy) AS energy
FROM clean_readings
WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL AND energy IS NOT NULL
GROUP BY ALL

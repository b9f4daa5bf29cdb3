SELECT location, day, count(*) AS n_loads, min(energy) AS low, max(energy) AS peak,
       avg(energy) AS mean_load,
       first(datetime_hourly ORDER BY energy DESC, datetime_hourly NULLS LAST) AS peak_at,
       CASE WHEN peak > 0 THEN mean_load / peak END AS load_factor
FROM clean_readings
WHERE day IS NOT NULL AND energy IS NOT NULL
GROUP BY location, day

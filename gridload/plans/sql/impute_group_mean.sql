SELECT location, datetime_hourly, day, hour,
       coalesce(energy, avg(energy) OVER whole_zone) AS energy,
       coalesce(energy_normalized, avg(energy_normalized) OVER whole_zone) AS energy_normalized,
       coalesce(t_f, avg(t_f) OVER whole_zone) AS t_f,
       coalesce(lmp, avg(lmp) OVER whole_zone) AS lmp,
       coalesce(total_lmp, avg(total_lmp) OVER whole_zone) AS total_lmp
FROM clean_readings
WINDOW whole_zone AS (PARTITION BY location)

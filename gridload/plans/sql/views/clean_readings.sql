-- Readings with NaN and infinite measures as null.
SELECT location, datetime_hourly, day, hour,
       CASE WHEN isfinite(energy) THEN energy END AS energy,
       CASE WHEN isfinite(energy_normalized) THEN energy_normalized END AS energy_normalized,
       CASE WHEN isfinite(t_f) THEN t_f END AS t_f,
       CASE WHEN isfinite(lmp) THEN lmp END AS lmp,
       CASE WHEN isfinite(total_lmp) THEN total_lmp END AS total_lmp
FROM readings

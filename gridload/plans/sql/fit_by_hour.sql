SELECT location, isodow(day) >= 6 AS weekend, hour,
       count(*) AS n_pairs,
       CASE WHEN min(t_f) < max(t_f) THEN regr_slope(energy_normalized, t_f) ELSE 0 END AS slope,
       avg(energy_normalized) - slope * avg(t_f) AS intercept,
       CASE WHEN min(energy_normalized) = max(energy_normalized) THEN NULL
            WHEN min(t_f) = max(t_f) THEN 0
            ELSE regr_r2(energy_normalized, t_f) END AS r2
FROM clean_readings
WHERE day IS NOT NULL AND hour IS NOT NULL AND t_f IS NOT NULL AND energy_normalized IS NOT NULL
GROUP BY location, weekend, hour

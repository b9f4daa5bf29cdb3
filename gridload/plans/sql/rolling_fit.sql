SELECT location, last_day AS day,
       count(*) AS n_pairs,
       CASE WHEN min(t_f) < max(t_f) THEN regr_slope(energy_normalized, t_f) ELSE 0 END AS slope,
       avg(energy_normalized) - slope * avg(t_f) AS intercept
FROM (SELECT location, day AS own_day, t_f, energy_normalized,
             day + unnest(range(30))::INT AS last_day
      FROM clean_readings
      WHERE day IS NOT NULL AND t_f IS NOT NULL AND energy_normalized IS NOT NULL)
GROUP BY location, last_day
HAVING max(own_day) = last_day

SELECT location,
       count(*) AS n_pairs,
       CASE WHEN min(t_f) < max(t_f) THEN regr_slope(energy_normalized, t_f) ELSE 0 END AS slope,
       avg(energy_normalized) - slope * avg(t_f) AS intercept
FROM selected_pairs
GROUP BY location

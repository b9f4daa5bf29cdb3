WITH chosen AS (SELECT * FROM ingested WHERE year(day) = 2021),
lines AS (
    SELECT location, count(*) AS n_pairs,
           CASE WHEN min(t_f) < max(t_f)
                THEN regr_slope(energy_normalized, t_f) ELSE 0 END AS slope,
           avg(energy_normalized) - slope * avg(t_f) AS intercept
    FROM chosen
    WHERE t_f IS NOT NULL AND energy_normalized IS NOT NULL
    GROUP BY location)
SELECT file_name, c.location, datetime_hourly, total_lmp,
       total_lmp / nullif(sum(total_lmp) OVER (PARTITION BY c.location), 0) AS energy_cost_pct,
       coalesce(n_pairs, 0) AS n_pairs, intercept, slope
FROM chosen c LEFT JOIN lines l ON l.location IS NOT DISTINCT FROM c.location

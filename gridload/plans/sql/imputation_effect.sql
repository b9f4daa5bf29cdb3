WITH filled AS (
    SELECT *,
           coalesce(t_f, least(greatest(avg(t_f) OVER z, min(t_f) OVER z), max(t_f) OVER z)) AS x,
           coalesce(energy_normalized, avg(energy_normalized) OVER z) AS y,
           coalesce(total_lmp, avg(total_lmp) OVER z) AS cost
    FROM clean_readings
    WINDOW z AS (PARTITION BY location))
SELECT location,
       regr_count(energy_normalized, t_f)::BIGINT AS n_pairs,
       CASE count(DISTINCT t_f) FILTER (energy_normalized IS NOT NULL)
            WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE regr_slope(energy_normalized, t_f) END AS slope,
       coalesce(sum(total_lmp), 0) AS total_cost,
       regr_count(y, x)::BIGINT AS n_pairs_filled,
       CASE count(DISTINCT x) FILTER (y IS NOT NULL)
            WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE regr_slope(y, x) END AS slope_filled,
       coalesce(sum(cost), 0) AS total_cost_filled
FROM filled
WHERE year(day) = 2021
GROUP BY location

SELECT location, count(*) AS n_rows, coalesce(sum(total_lmp), 0) AS total_cost, max(energy) AS peak,
       min(t_f) AS t_min, max(t_f) AS t_max,
       min(min(t_f)) OVER () AS all_t_min, max(max(t_f)) OVER () AS all_t_max
FROM selected
GROUP BY location

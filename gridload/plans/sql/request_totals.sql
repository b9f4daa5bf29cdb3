SELECT request_id, location, count(day) AS n_rows, coalesce(sum(total_lmp), 0) AS total_cost,
       max(energy) AS peak, min(t_f) AS t_min, max(t_f) AS t_max
FROM request_zones LEFT JOIN requested_readings USING (request_id, location)
GROUP BY ALL

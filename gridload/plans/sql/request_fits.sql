WITH extents AS (
    SELECT request_id, min(lo) AS grid_lo, max(hi) AS grid_hi
    FROM valid_requests
    JOIN (SELECT day, min(t_f) AS lo, max(t_f) AS hi FROM selected GROUP BY day)
      ON day BETWEEN first_day AND last_day
    GROUP BY request_id)
SELECT request_id, location, grid_lo, grid_hi,
       count(*) AS n_pairs,
       CASE WHEN min(t_f) < max(t_f) THEN regr_slope(energy_normalized, t_f) ELSE 0 END AS slope,
       avg(energy_normalized) - slope * avg(t_f) AS intercept
FROM requested_readings JOIN extents USING (request_id)
WHERE t_f IS NOT NULL AND energy_normalized IS NOT NULL
GROUP BY request_id, location, grid_lo, grid_hi

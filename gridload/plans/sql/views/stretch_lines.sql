-- The line of every stretch of a zone's days that is long enough to be a segment.
WITH days AS (
    SELECT location, day, row_number() OVER (PARTITION BY location ORDER BY day) AS place,
           count(*) OVER (PARTITION BY location) AS n_days
    FROM (SELECT DISTINCT location, day FROM selected_pairs)
)
SELECT location, n_days, opening.place - 1 AS n_before, closing.place AS n_through,
       opening.day AS first_day, closing.day AS last_day, count(*) AS n_pairs,
       min(t_f) AS x_min, max(t_f) AS x_max, least(greatest(avg(t_f), x_min), x_max) AS x_mean,
       avg(energy_normalized) AS y_mean,
       CASE WHEN x_min < x_max THEN regr_slope(energy_normalized, t_f) ELSE 0 END AS slope,
       greatest(regr_syy(energy_normalized, t_f) - slope * regr_sxy(energy_normalized, t_f), 0)
           AS sse
FROM days opening
JOIN days closing USING (location, n_days)
JOIN selected_pairs pairs USING (location)
WHERE closing.place - opening.place + 1 >= least(14, n_days)
  AND pairs.day BETWEEN opening.day AND closing.day
GROUP BY location, n_days, opening.place, closing.place, opening.day, closing.day

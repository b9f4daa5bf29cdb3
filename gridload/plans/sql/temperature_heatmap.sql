WITH filled AS (
    SELECT hour, day, t_f AS mean_t_f
    FROM cells
    WHERE location = 'NEMA' AND year(day) = 2021 AND t_f IS NOT NULL)
SELECT hour, day, mean_t_f
FROM (SELECT hour, unnest((SELECT list(DISTINCT day) FROM filled)) AS day FROM filled GROUP BY hour)
LEFT JOIN filled USING (hour, day)

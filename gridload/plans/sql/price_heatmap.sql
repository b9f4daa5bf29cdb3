WITH filled AS (
    SELECT hour, day, lmp AS mean_lmp
    FROM cells
    WHERE location = 'NEMA' AND year(day) = 2021 AND lmp IS NOT NULL)
SELECT hour, day, mean_lmp
FROM (SELECT hour, unnest((SELECT list(DISTINCT day) FROM filled)) AS day FROM filled GROUP BY hour)
LEFT JOIN filled USING (hour, day)

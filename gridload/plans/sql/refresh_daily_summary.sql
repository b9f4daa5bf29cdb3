WITH touched AS (
    SELECT location, day FROM winners
    UNION
    SELECT location, day FROM clean_readings SEMI JOIN winners USING (location, datetime_hourly))
SELECT location, day, count(*) AS n_rows, max(energy) AS peak,
       coalesce(sum(total_lmp), 0) AS total_cost, avg(t_f) AS mean_t_f, avg(lmp) AS mean_lmp,
       count(touched.day) > 0 AS restated
FROM merged_readings LEFT JOIN touched USING (location, day)
WHERE location IS NOT NULL AND day IS NOT NULL
GROUP BY ALL

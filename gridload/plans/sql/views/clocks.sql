-- Around a change of New York's clocks, two hours on the wall last one hour or three.
WITH hours AS (
    SELECT location, date_trunc('hour', datetime_hourly) AS hour_start, count(*) AS n
    FROM (SELECT DISTINCT * FROM clean_readings)
    GROUP BY ALL
), flanked AS (
    SELECT earlier.location, earlier.hour_start + INTERVAL 1 HOUR AS middle,
           2 * coalesce(during.n, 0) / (earlier.n + later.n) AS rate,
           epoch(timezone('America/New_York', later.hour_start))
               - epoch(timezone('America/New_York', earlier.hour_start)) AS seconds
    FROM hours AS earlier
    JOIN hours AS later
        ON later.location = earlier.location
        AND later.hour_start = earlier.hour_start + INTERVAL 2 HOUR
    LEFT JOIN hours AS during
        ON during.location = earlier.location
        AND during.hour_start = earlier.hour_start + INTERVAL 1 HOUR
), votes AS (
    SELECT location,
           CASE WHEN hour(middle) = 2 AND seconds = 3600 THEN rate < 0.5
                WHEN hour(middle) = 1 AND seconds = 10800 THEN rate > 1.5 END AS followed
    FROM flanked
)
SELECT location,
       count(*) FILTER (followed) AS n_followed,
       count(*) FILTER (NOT followed) AS n_ignored,
       CASE WHEN n_followed > n_ignored THEN 'daylight_saving'
            WHEN n_ignored > n_followed THEN 'standard' ELSE 'unknown' END AS clock
FROM (SELECT DISTINCT location FROM readings WHERE location IS NOT NULL)
LEFT JOIN votes USING (location)
GROUP BY location

-- Each zone's runs of hours above the load that lies a twentieth down its duration curve.
WITH zones AS (
    SELECT location, count(*) AS n,
           list(energy ORDER BY energy DESC)[(count(*) - 1) // 20 + 1] AS threshold
    FROM hourly_loads GROUP BY location
), high AS (
    SELECT *, hour_start > lag(hour_start) OVER (PARTITION BY location ORDER BY hour_start)
                  + INTERVAL 24 HOUR AS is_apart
    FROM hourly_loads JOIN zones USING (location)
    WHERE energy - threshold > 1e-6
), numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY location ORDER BY hour_start) AS episode
    FROM high
)
SELECT location, n, threshold, episode, max(energy - threshold) AS excess, max(energy) AS peak,
       min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS n_high_hours
FROM numbered GROUP BY ALL

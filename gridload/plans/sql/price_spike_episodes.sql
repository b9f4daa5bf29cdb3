WITH hours AS (
    SELECT location, date_trunc('hour', datetime_hourly) AS hour_start, max(lmp) AS lmp,
           sum(total_lmp) AS cost, sum(sum(total_lmp)) OVER (PARTITION BY location) AS zone_cost
    FROM clean_readings
    WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL
    GROUP BY location, hour_start),
spikes AS (SELECT * FROM hours WHERE lmp >= 100),
starts AS (
    SELECT a.location, a.hour_start AS first_hour
    FROM spikes a
    ANTI JOIN spikes b ON a.location = b.location AND a.hour_start = b.hour_start + INTERVAL 1 HOUR)
SELECT s.location, first_hour, max(hour_start) AS last_hour, count(*) AS n_hours,
       max(lmp) AS max_lmp, coalesce(sum(cost), 0) AS total_cost,
       total_cost / nullif(max(zone_cost), 0) AS cost_share
FROM spikes s ASOF JOIN starts ON s.location = starts.location AND hour_start >= first_hour
GROUP BY s.location, first_hour

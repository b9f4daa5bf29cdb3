WITH zone_hours AS (
    SELECT location, date_trunc('hour', datetime_hourly) AS hour_start, avg(energy) AS energy
    FROM selected
    WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL AND energy IS NOT NULL
    GROUP BY ALL)
SELECT row_number() OVER (ORDER BY system_load DESC) - 1 AS position,
       coalesce(position / nullif(count(*) OVER () - 1, 0), 0) AS ldc_index,
       system_load,
       system_load / nullif(max(system_load) OVER (), 0) AS peak_fraction
FROM (SELECT sum(energy) AS system_load FROM zone_hours GROUP BY hour_start)

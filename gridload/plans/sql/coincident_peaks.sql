WITH loads AS (SELECT *, date_trunc('month', hour_start)::DATE AS month FROM hourly_loads),
system_hours AS (
    SELECT month, hour_start, sum(energy) AS system_load,
           max(sum(energy)) OVER (PARTITION BY month) AS highest
    FROM loads
    GROUP BY month, hour_start),
system_peaks AS (
    SELECT month, min(hour_start) AS peak_hour, arg_min(system_load, hour_start) AS system_load
    FROM system_hours
    WHERE highest - system_load <= 1e-9 * abs(highest)
    GROUP BY month)
SELECT month, location, peak_hour, max(energy) AS own_peak,
       max(energy) FILTER (hour_start = peak_hour) AS load_at_peak,
       load_at_peak / nullif(system_load, 0) AS system_share
FROM loads JOIN system_peaks USING (month)
GROUP BY month, location, peak_hour, system_load

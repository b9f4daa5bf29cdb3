WITH mended AS (
    SELECT r.* REPLACE (coalesce(usual_location, r.location) AS location),
           usual_location IS NOT NULL AS renamed, date_trunc('hour', datetime_hourly) AS hour_start
    FROM clean_readings r LEFT JOIN name_variants v ON v.location = r.location),
hours AS (
    SELECT location, hour_start, avg(energy) AS mean
    FROM mended
    WHERE location IS NOT NULL AND hour_start IS NOT NULL AND energy IS NOT NULL
    GROUP BY ALL),
medians AS (
    SELECT location, hour_start, quantile_disc(mean, 0.5) OVER nearby AS lower,
           -quantile_disc(-mean, 0.5) OVER nearby AS upper
    FROM hours
    WINDOW nearby AS (PARTITION BY location ORDER BY hour_start
                      RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR FOLLOWING)
    QUALIFY count(*) OVER nearby >= 3 AND lower > 0),
marked AS (
    SELECT * EXCLUDE (hour_start, lower, upper),
           CASE WHEN energy > upper * 1.5 THEN 'spike'
                WHEN energy * 1.5 < lower THEN 'dropout' END AS glitch
    FROM mended LEFT JOIN medians USING (location, hour_start))
SELECT * REPLACE (if(glitch IS NULL, energy, NULL) AS energy,
                  if(glitch IS NULL, energy_normalized, NULL) AS energy_normalized,
                  if(glitch IS NULL, total_lmp, NULL) AS total_lmp)
FROM marked

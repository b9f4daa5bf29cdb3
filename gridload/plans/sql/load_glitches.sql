WITH hours AS (
    SELECT location, date_trunc('hour', datetime_hourly) AS hour_start, avg(energy) AS mean,
           max(energy) AS spike, min(energy) AS dropout,
           max(max(energy)) OVER (PARTITION BY location) AS peak
    FROM selected
    WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL AND energy IS NOT NULL
    GROUP BY location, hour_start),
medians AS (
    SELECT *, quantile_disc(mean, 0.5) OVER nearby AS lower,
           -quantile_disc(-mean, 0.5) OVER nearby AS upper
    FROM hours
    WINDOW nearby AS (PARTITION BY location ORDER BY hour_start
                      RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR FOLLOWING)
    QUALIFY count(*) OVER nearby >= 3 AND lower > 0)
SELECT location, hour_start, kind, energy, if(kind = 'spike', upper, lower) AS usual_load,
       energy = peak AS sets_peak
FROM medians UNPIVOT (energy FOR kind IN (spike, dropout))
WHERE if(kind = 'spike', energy > upper * 1.5, energy * 1.5 < lower)

WITH chosen AS (SELECT * FROM ingested WHERE year(day) = 2021),
lines AS (
    SELECT location,
           CASE WHEN min(t_f) < max(t_f)
                THEN regr_slope(energy_normalized, t_f) ELSE 0 END AS slope,
           avg(energy_normalized) - slope * avg(t_f) AS intercept
    FROM chosen
    WHERE location IN ('VT', 'NEMA') AND t_f IS NOT NULL AND energy_normalized IS NOT NULL
    GROUP BY location),
grid AS (SELECT min(t_f) + unnest(range(ceil(max(t_f) - min(t_f))::BIGINT)) AS x FROM chosen),
pair_curves AS (
    SELECT location,
           row_number() OVER (PARTITION BY location ORDER BY energy DESC) - 1 AS position,
           energy / nullif(max(energy) OVER (PARTITION BY location), 0) AS y,
           count(*) FILTER (location = 'VT') OVER () AS n_vt,
           count(*) FILTER (location = 'NEMA') OVER () AS n_nema
    FROM chosen
    WHERE location IN ('VT', 'NEMA') AND energy IS NOT NULL),
matrix AS (
    SELECT location, day::TIMESTAMP AS moment, hour, avg(t_f) AS t_f, avg(lmp) AS lmp
    FROM chosen
    WHERE location = 'NEMA' AND hour IS NOT NULL
    GROUP BY ALL)
SELECT 'load' AS dataset, location, datetime_hourly AS moment, NULL::DOUBLE AS x, energy AS y
FROM chosen
UNION ALL
SELECT 'demand', location, NULL, t_f, energy_normalized FROM chosen
UNION ALL
SELECT 'fit', location, NULL, x, intercept + slope * x
FROM (SELECT *, unnest((SELECT list(x) FROM grid)) AS x FROM lines)
UNION ALL
SELECT 'duration', location, NULL, coalesce(position / nullif(n_vt - 1, 0), 0), y
FROM pair_curves WHERE position < least(n_vt, n_nema)
UNION ALL
SELECT 'temperature', location, moment, hour, t_f FROM matrix WHERE t_f IS NOT NULL
UNION ALL
SELECT 'price', location, moment, hour, lmp FROM matrix WHERE lmp IS NOT NULL

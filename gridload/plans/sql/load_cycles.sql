-- The normal equations of two regressors, for zones whose hours show both cosine and sine.
WITH zones AS (
    SELECT location FROM hourly_loads
    GROUP BY location HAVING count(*) >= 336 AND max(energy) - min(energy) > 1e-6
), waves AS (
    SELECT location, period_hours::INTEGER AS period_hours, energy AS y,
           2 * pi() * (epoch(hour_start) / 3600 % period_hours) / period_hours AS angle,
           cos(angle) AS c, sin(angle) AS s
    FROM hourly_loads JOIN zones USING (location), range(3, 337) AS periods(period_hours)
), sums AS (
    SELECT location, period_hours, var_pop(y) AS yy, var_pop(c) AS cc, var_pop(s) AS ss,
           covar_pop(c, s) AS cs, covar_pop(y, c) AS yc, covar_pop(y, s) AS ys
    FROM waves GROUP BY ALL
), powers AS (
    SELECT location, period_hours,
           (yc * yc * ss - 2 * yc * ys * cs + ys * ys * cc) / (cc * ss - cs * cs) / yy AS power
    FROM sums
), marked AS (
    SELECT *, power - lag(power) OVER by_period > 1e-9
              AND power - lead(power) OVER by_period > 1e-9 AS is_cycle
    FROM powers
    WINDOW by_period AS (PARTITION BY location ORDER BY period_hours)
)
SELECT location, period_hours, power,
       CASE WHEN is_cycle
            THEN row_number() OVER (PARTITION BY location, is_cycle ORDER BY power DESC)::INTEGER
       END AS cycle_rank
FROM marked

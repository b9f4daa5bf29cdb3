WITH levels AS (
    SELECT ['zone_month', 'zone', 'month', 'all'][1 + grouping(location, month)] AS level,
           location, month, coalesce(sum(total_lmp), 0) AS total_cost,
           sum(total_lmp) FILTER (energy IS NOT NULL)
               / nullif(sum(energy) FILTER (total_lmp IS NOT NULL), 0) AS unit_cost
    FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM clean_readings)
    WHERE location IS NOT NULL AND day IS NOT NULL
    GROUP BY CUBE (location, month)
    HAVING count(*) > 0)
SELECT *, total_cost / nullif(
           CASE WHEN level = 'zone_month'
                THEN max(total_cost) FILTER (level = 'zone') OVER (PARTITION BY location)
                ELSE max(total_cost) FILTER (level = 'all') OVER () END, 0) AS cost_share
FROM levels

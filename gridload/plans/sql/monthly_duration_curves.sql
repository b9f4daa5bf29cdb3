WITH months AS (
    SELECT location, date_trunc('month', day)::DATE AS month,
           list(energy ORDER BY energy DESC) AS loads
    FROM clean_readings
    WHERE day IS NOT NULL AND energy IS NOT NULL
    GROUP BY ALL)
SELECT location, month, "percent", energy, energy / nullif(peak, 0) AS peak_fraction
FROM (SELECT location, month, loads[1] AS peak, unnest(range(101))::INT AS "percent",
             unnest([loads[1 + p * (len(loads) - 1) // 100] FOR p IN range(101)]) AS energy
      FROM months)

SELECT z.location, date_trunc('month', day)::DATE AS month, hour, count(*) AS n_days,
       avg(z.lmp - hub.lmp) AS mean_spread, max(abs(z.lmp - hub.lmp)) AS max_abs_spread
FROM cells z JOIN cells hub USING (day, hour)
WHERE hub.location = 'NEMA' AND z.location <> 'NEMA' AND z.lmp - hub.lmp IS NOT NULL
GROUP BY ALL

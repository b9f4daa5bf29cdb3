SELECT request_id, location, count(*) AS n_loads, peak,
       CASE WHEN peak > 0 THEN count(*) FILTER (energy / peak >= 0.5) / count(*) END AS share_50,
       CASE WHEN peak > 0 THEN count(*) FILTER (energy / peak >= 0.75) / count(*) END AS share_75,
       CASE WHEN peak > 0 THEN count(*) FILTER (energy / peak >= 0.9) / count(*) END AS share_90
FROM requested_readings
JOIN (SELECT request_id, location, max(energy) AS peak FROM requested_readings GROUP BY ALL)
  USING (request_id, location)
WHERE energy IS NOT NULL
GROUP BY request_id, location, peak

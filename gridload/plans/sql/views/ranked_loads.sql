SELECT location, energy,
       row_number() OVER (PARTITION BY location ORDER BY energy DESC) - 1 AS position,
       count(*) OVER (PARTITION BY location) AS n,
       max(energy) OVER (PARTITION BY location) AS peak
FROM selected
WHERE energy IS NOT NULL

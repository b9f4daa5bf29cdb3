SELECT location, lmp,
       (sum(n) OVER from_above)::BIGINT AS n_at_or_above,
       n_at_or_above / sum(n) OVER whole_zone AS time_share,
       sum(cost) OVER from_above / nullif(sum(cost) OVER whole_zone, 0) AS cost_share
FROM (SELECT location, lmp, count(*) AS n, coalesce(sum(total_lmp), 0) AS cost
      FROM selected
      WHERE lmp IS NOT NULL
      GROUP BY ALL)
WINDOW whole_zone AS (PARTITION BY location),
       from_above AS (PARTITION BY location ORDER BY lmp DESC)

SELECT location, decile, count(*) AS n_loads, min(energy) AS low, max(energy) AS high,
       coalesce(sum(total_lmp), 0) AS total_cost,
       total_cost / nullif(sum(total_cost) OVER (PARTITION BY location), 0) AS cost_share
FROM (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY location ORDER BY energy DESC) - 1)
                     // count(*) OVER (PARTITION BY location))::INT AS decile
      FROM selected
      WHERE energy IS NOT NULL)
GROUP BY location, decile

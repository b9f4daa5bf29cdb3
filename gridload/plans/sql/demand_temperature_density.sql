SELECT location, t_bin, load_bin, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM (SELECT location, try_cast(floor(t_f) AS BIGINT) AS t_bin,
             try_cast(floor(energy_normalized * 50) AS BIGINT) AS load_bin
      FROM selected_pairs)
WHERE t_bin IS NOT NULL AND load_bin IS NOT NULL
GROUP BY location, t_bin, load_bin

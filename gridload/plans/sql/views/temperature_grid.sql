SELECT grid_index, lo + grid_index AS x
FROM (SELECT min(t_f) AS lo, unnest(range(ceil(max(t_f) - min(t_f))::BIGINT)) AS grid_index
      FROM selected)

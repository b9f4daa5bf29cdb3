SELECT location, point.grid_index, point.x, intercept + slope * point.x AS y_fit
FROM (SELECT *, unnest((SELECT list(g) FROM temperature_grid g)) AS point FROM zone_lines)

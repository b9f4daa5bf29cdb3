SELECT location, later.first_day AS change_day,
       earlier.slope AS slope_before, later.slope AS slope_after,
       earlier.slope * (later.x_mean - earlier.x_mean) AS weather_shift,
       later.y_mean - earlier.y_mean - weather_shift AS demand_shift,
       later.x_mean NOT BETWEEN earlier.x_min AND earlier.x_max AS extrapolated,
       1 - (earlier.sse + later.sse) / joined.sse AS error_removed
FROM demand_segments earlier
JOIN demand_segments later USING (location)
JOIN stretch_lines joined USING (location)
WHERE later.n_before = earlier.n_through
  AND joined.n_before = earlier.n_before AND joined.n_through = later.n_through

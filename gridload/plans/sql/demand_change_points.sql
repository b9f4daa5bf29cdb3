SELECT location, first_day, last_day, n_pairs, y_mean - slope * x_mean AS intercept, slope, sse
FROM demand_segments

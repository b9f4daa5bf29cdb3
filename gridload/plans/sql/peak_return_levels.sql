SELECT location, return_years, threshold, n_events, tail_shape, tail_scale, return_level
FROM tail_levels

SELECT location, first_hour, last_hour, n_high_hours, peak, excess,
       8760 * n_events / tails.n * CASE
           WHEN abs(tail_shape) < 1e-8 THEN exp(-excess / tail_scale)
           ELSE pow(greatest(1 + tail_shape * excess / tail_scale, 0), -1 / tail_shape)
       END AS events_per_year
FROM high_episodes LEFT JOIN pareto_tails tails USING (location)

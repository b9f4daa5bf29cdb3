-- The load that the tail puts above all but one of the k episodes in so many years.
SELECT *, return_years * 8760 * n_events / n AS k,
       threshold + tail_scale
           * if(abs(tail_shape) < 1e-8, ln(k), (pow(k, tail_shape) - 1) / tail_shape)
           AS return_level
FROM pareto_tails, unnest([1, 2, 5, 10]) AS periods(return_years)

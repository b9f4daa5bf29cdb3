-- The tail is fitted afresh, from all pairs, without each episode in turn.
WITH spreads AS (
    SELECT location, absent.episode, avg(one.excess) AS m,
           avg(abs(one.excess - other.excess)) / 2 AS g
    FROM high_episodes absent
    JOIN high_episodes one USING (location)
    JOIN high_episodes other USING (location)
    WHERE one.episode <> other.episode AND absent.episode NOT IN (one.episode, other.episode)
    GROUP BY ALL
), refits AS (
    SELECT *, CASE WHEN g > 1e-6 THEN 2 - m / g END AS shape,
           (1 - shape) * m * if(abs(shape) < 1e-8, ln(k), (pow(k, shape) - 1) / shape) AS refit
    FROM spreads JOIN tail_levels USING (location)
), errors AS (
    SELECT location, return_years, n_events, max(return_level) AS return_level,
           CASE WHEN count(refit) = n_events THEN sqrt((n_events - 1) * var_pop(refit)) END
               AS tail_error,
           max(tail_scale * pow(k, tail_shape) / sqrt(n_events)) AS rate_error
    FROM refits GROUP BY location, return_years, n_events
)
SELECT *, sqrt(tail_error ** 2 + rate_error ** 2) AS standard_error FROM errors

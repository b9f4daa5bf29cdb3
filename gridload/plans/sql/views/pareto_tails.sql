-- Each zone's generalised Pareto tail, from all pairs of its episodes.
WITH spreads AS (
    SELECT location, n, threshold, count(DISTINCT one.episode) AS n_events, avg(one.excess) AS m,
           avg(abs(one.excess - other.excess)) / 2 AS g
    FROM high_episodes one
    JOIN (SELECT location, episode, excess FROM high_episodes) other USING (location)
    WHERE one.episode <> other.episode
    GROUP BY ALL
)
SELECT location, n, threshold, n_events,
       2 - m / g AS tail_shape, (1 - tail_shape) * m AS tail_scale
FROM spreads WHERE n_events >= 5 AND g > 1e-6

WITH moments AS (
    SELECT location, day, datetime_hourly,
           sum(least(n_exported, n_stored)) AS equal, sum(n_exported) AS exported,
           sum(n_stored) AS stored,
           sum(n_exported * total_lmp) AS exported_cost, sum(n_stored * total_lmp) AS stored_cost
    FROM export_counts
    GROUP BY ALL
)
SELECT location, day,
       sum(equal)::BIGINT AS n_equal,
       sum(least(exported, stored) - equal)::BIGINT AS n_changed,
       sum(greatest(exported - stored, 0))::BIGINT AS n_only_exported,
       sum(greatest(stored - exported, 0))::BIGINT AS n_only_stored,
       coalesce(sum(exported_cost), 0) AS exported_cost,
       coalesce(sum(stored_cost), 0) AS stored_cost
FROM moments
GROUP BY ALL

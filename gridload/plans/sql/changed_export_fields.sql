WITH field_values AS (
    SELECT location, day, datetime_hourly,
           greatest(n_exported - n_stored, 0) AS exported,
           greatest(n_stored - n_exported, 0) AS stored,
           unnest(['hour', 'energy', 'energy_normalized', 't_f', 'lmp', 'total_lmp']) AS field,
           unnest([hour, energy, energy_normalized, t_f, lmp, total_lmp]) AS value
    FROM export_counts
    WHERE n_exported <> n_stored
), by_value AS (
    SELECT location, day, datetime_hourly, field, value,
           sum(exported) AS exported, sum(stored) AS stored
    FROM field_values
    GROUP BY ALL
), moments AS (
    SELECT location, field, least(sum(exported), sum(stored)) AS n_pairs,
           sum(least(exported, stored)) AS n_alike,
           sum(value * exported) / nullif(sum(exported) FILTER (value IS NOT NULL), 0)
               - sum(value * stored) / nullif(sum(stored) FILTER (value IS NOT NULL), 0) AS shift
    FROM by_value
    GROUP BY location, day, datetime_hourly, field
)
SELECT location, field, sum(n_pairs)::BIGINT AS n_changed,
       sum(n_pairs - n_alike)::BIGINT AS n_differing,
       sum(shift * n_pairs) / sum(n_pairs) FILTER (shift IS NOT NULL) AS mean_shift,
       max(abs(shift)) AS largest_shift
FROM moments
WHERE n_pairs > 0
GROUP BY ALL

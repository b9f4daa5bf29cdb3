SELECT location, count(*) AS n_rows, count(*) - count(DISTINCT r) AS n_repeats,
       count(DISTINCT datetime_hourly) AS n_times,
       count(*) FILTER (datetime_hourly IS NULL OR day IS NULL OR hour IS NULL) AS n_missing_label,
       count(*) - count(energy) AS n_missing_energy,
       count(*) - count(energy_normalized) AS n_missing_normalized,
       count(*) - count(t_f) AS n_missing_t_f,
       count(*) - count(lmp) AS n_missing_lmp,
       count(*) - count(total_lmp) AS n_missing_cost,
       count(*) FILTER (day <> datetime_hourly::DATE) AS n_day_mismatch,
       count(*) FILTER (hour <> hour(datetime_hourly)) AS n_hour_mismatch,
       min(day) AS first_day, max(day) AS last_day,
       count(energy) > 0 AND regr_count(energy_normalized, t_f) > 0 AS reportable
FROM clean_readings r
GROUP BY location

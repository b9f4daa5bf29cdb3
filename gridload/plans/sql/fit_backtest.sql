WITH pairs AS (SELECT *, date_trunc('month', day)::DATE AS month FROM selected_pairs),
trained AS (
    SELECT fold.location, fold.month, count(*) AS n_train, avg(energy_normalized) AS mean_y,
           CASE WHEN min(t_f) < max(t_f)
                THEN regr_slope(energy_normalized, t_f) ELSE 0 END AS slope,
           mean_y - slope * avg(t_f) AS intercept
    FROM (SELECT DISTINCT location, month FROM pairs) fold
    JOIN pairs ON pairs.location = fold.location AND pairs.month <> fold.month
    GROUP BY fold.location, fold.month)
SELECT location, month, n_train, count(*) AS n_test,
       sqrt(avg((energy_normalized - intercept - slope * t_f) ** 2)) AS rmse,
       sqrt(avg((energy_normalized - mean_y) ** 2)) AS baseline_rmse
FROM pairs JOIN trained USING (location, month)
GROUP BY ALL

WITH models AS (
    SELECT location, intercept, slope,
           sqrt(avg((energy_normalized - intercept - slope * t_f) ** 2)) AS rmse
    FROM selected_pairs JOIN zone_lines USING (location)
    GROUP BY ALL)
SELECT message_id, location, intercept + slope * t_f AS y_fit,
       energy_normalized - y_fit AS residual, rmse
FROM messages JOIN models USING (location)
WHERE rmse >= 1e-6 AND abs(residual) > 3 * rmse

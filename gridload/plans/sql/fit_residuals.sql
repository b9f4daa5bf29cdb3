SELECT r.location, datetime_hourly, t_f, energy_normalized,
       intercept + slope * t_f AS y_fit, energy_normalized - y_fit AS residual
FROM selected r LEFT JOIN zone_lines m ON r.location IS NOT DISTINCT FROM m.location

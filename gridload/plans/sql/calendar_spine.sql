SELECT day_offset, day,
       CASE WHEN dayofmonth(day) = 1 THEN strftime(day, '%Y-%m-%d') END AS label,
       count(r.day) AS n_readings, count(DISTINCT location) AS n_zones
FROM (SELECT range::INT AS day_offset, DATE '2021-01-01' + day_offset AS day FROM range(365))
LEFT JOIN readings r USING (day)
GROUP BY ALL

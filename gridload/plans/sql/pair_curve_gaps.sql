SELECT left_location, right_location, a.n AS n_left, b.n AS n_right,
       avg(abs(a.peak_fraction - b.peak_fraction)) AS mean_gap,
       max(abs(a.peak_fraction - b.peak_fraction)) AS max_gap
FROM (SELECT DISTINCT left_location, right_location FROM range_requests)
JOIN curves a ON a.location = left_location
JOIN curves b ON b.location = right_location AND b.position = a.position
WHERE a.peak > 0 AND b.peak > 0
GROUP BY ALL

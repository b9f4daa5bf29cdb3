WITH figures AS (
    SELECT request_id, location, count(energy) AS n_loads, max(energy) AS peak
    FROM requested_readings
    GROUP BY ALL)
SELECT q.request_id, a.peak AS left_peak, b.peak AS right_peak,
       CASE WHEN v.request_id IS NOT NULL
            THEN least(coalesce(a.n_loads, 0), coalesce(b.n_loads, 0)) END AS n_curve_points,
       CASE WHEN n_curve_points IS NULL THEN 'invalid'
            WHEN n_curve_points = 0 THEN 'no_data' ELSE 'ok' END AS status
FROM range_requests q
LEFT JOIN valid_requests v ON v.request_id = q.request_id
LEFT JOIN figures a ON a.request_id = q.request_id AND a.location = q.left_location
LEFT JOIN figures b ON b.request_id = q.request_id AND b.location = q.right_location

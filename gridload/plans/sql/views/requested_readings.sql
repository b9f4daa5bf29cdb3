SELECT q.request_id, r.*
FROM request_zones q
JOIN selected r ON r.location = q.location AND r.day BETWEEN q.first_day AND q.last_day

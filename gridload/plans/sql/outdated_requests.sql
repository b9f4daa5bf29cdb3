SELECT request_id, count(message_id) AS n_messages, count(DISTINCT day) AS n_days,
       min(day) AS first_day, max(day) AS last_day, min(published_at) AS outdated_at
FROM valid_requests r
LEFT JOIN messages m ON m.published_at > r.requested_at
                    AND m.day BETWEEN r.first_day AND r.last_day
                    AND m.location IN (r.left_location, r.right_location)
GROUP BY request_id

SELECT request_id, first_day, last_day,
       unnest(list_distinct([left_location, right_location])) AS location
FROM valid_requests

SELECT *, DATE '2021-01-01' + lo_offset AS first_day, DATE '2021-01-01' + hi_offset AS last_day
FROM range_requests
WHERE 0 <= lo_offset AND lo_offset <= hi_offset AND hi_offset <= 364

WITH versions AS (
    SELECT * FROM messages
    WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY location, datetime_hourly, published_at)
), firsts AS (
    SELECT location, datetime_hourly, min(published_at) AS valid_to FROM versions GROUP BY ALL
)
SELECT * EXCLUDE (message_id, published_at), message_id, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY location, datetime_hourly ORDER BY published_at)
           AS valid_to
FROM versions
UNION ALL BY NAME
SELECT * FROM clean_readings LEFT JOIN firsts USING (location, datetime_hourly)

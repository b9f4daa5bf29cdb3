-- The current message of each zone and timestamp.
SELECT *
FROM messages
WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY location, datetime_hourly ORDER BY published_at DESC, message_id DESC)

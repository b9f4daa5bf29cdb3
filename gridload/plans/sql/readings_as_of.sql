-- The readings merged with only the messages that were out when the reporting year ended.
WITH known AS (
    SELECT * EXCLUDE (message_id, published_at) FROM messages
    WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL
      AND published_at <= TIMESTAMP '2022-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY location, datetime_hourly ORDER BY published_at DESC, message_id DESC
    ) = 1
)
SELECT * FROM clean_readings ANTI JOIN known USING (location, datetime_hourly)
UNION ALL BY NAME
SELECT * FROM known

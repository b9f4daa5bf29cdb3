SELECT * EXCLUDE (issued_at)
FROM (SELECT i.*, received_at AS issued_at FROM ingested i JOIN reading_files USING (file_name)
      UNION ALL BY NAME
      SELECT * RENAME (published_at AS issued_at) FROM messages)
WHERE location IS NOT NULL AND datetime_hourly IS NOT NULL
QUALIFY rank() OVER (PARTITION BY location, datetime_hourly
                     ORDER BY issued_at DESC, message_id DESC NULLS LAST, file_name DESC) = 1

SELECT * FROM clean_readings ANTI JOIN winners USING (location, datetime_hourly)
UNION ALL BY NAME
SELECT * EXCLUDE (published_at) FROM winners

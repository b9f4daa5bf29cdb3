SELECT location, published_at AS last_heard, published_at + INTERVAL 3 HOUR AS alert_at,
       lead(published_at) OVER (PARTITION BY location ORDER BY published_at) AS resumed_at
FROM (SELECT DISTINCT location, published_at FROM messages WHERE location IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(published_at) FROM messages)) > alert_at

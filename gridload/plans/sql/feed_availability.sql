-- The waits from each message to the next cover all the time for which a zone is watched.
WITH waits AS (
    SELECT location, published_at AS heard, published_at + INTERVAL 3 HOUR AS due,
           coalesce(
               lead(published_at) OVER (PARTITION BY location ORDER BY published_at),
               (SELECT max(published_at) FROM messages)
           ) AS ended
    FROM messages
    WHERE location IS NOT NULL
), dated AS (
    SELECT *, unnest(generate_series(date_trunc('day', heard), ended, INTERVAL 1 DAY)) AS midnight
    FROM waits
), pieces AS (
    SELECT *, least(ended, midnight + INTERVAL 1 DAY) AS closing FROM dated
)
SELECT location, midnight::DATE AS feed_date,
       sum(epoch_us(closing) - epoch_us(greatest(heard, midnight))) / 1e6 AS watched_seconds,
       sum(greatest(epoch_us(closing) - epoch_us(greatest(due, midnight)), 0)) / 1e6
           AS overdue_seconds,
       count(*) FILTER (due < ended AND due::DATE = midnight::DATE) AS n_alerts,
       1 - overdue_seconds / watched_seconds AS availability
FROM pieces
GROUP BY location, midnight
HAVING watched_seconds > 0

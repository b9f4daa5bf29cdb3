WITH stored_peaks AS (
    SELECT location, date_trunc('month', day)::DATE AS month, max(energy) AS stored_peak
    FROM clean_readings
    GROUP BY ALL)
SELECT message_id, location, month, energy,
       greatest(stored_peak, max(energy) OVER (
           PARTITION BY location, month ORDER BY published_at, message_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS previous_peak
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM messages)
LEFT JOIN stored_peaks USING (location, month)
WHERE location IS NOT NULL AND day IS NOT NULL AND energy IS NOT NULL
QUALIFY previous_peak IS NULL OR energy > previous_peak

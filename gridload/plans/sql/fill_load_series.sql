WITH hours AS (
    SELECT location,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_loads
    GROUP BY location)
SELECT h.location, h.hour_start,
       greatest(date_diff('hour', a.hour_start, b.hour_start) - 1, 0) AS gap_hours,
       a.energy
           + (b.energy - a.energy) * date_diff('hour', a.hour_start, h.hour_start) / (gap_hours + 1)
           AS energy
FROM hours h
ASOF JOIN hourly_loads a ON h.location = a.location AND h.hour_start >= a.hour_start
ASOF JOIN hourly_loads b ON h.location = b.location AND h.hour_start <= b.hour_start

SELECT location, day, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       coalesce(sum(total_lmp) FILTER (NOT late), 0) AS total_cost,
       max(energy) FILTER (NOT late) AS peak
FROM (SELECT *, published_at >= day + INTERVAL 48 HOUR AS late FROM messages WHERE day IS NOT NULL)
GROUP BY ALL

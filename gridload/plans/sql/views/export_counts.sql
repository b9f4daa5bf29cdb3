-- How often the exports and the stored table hold each distinct reading.
SELECT * EXCLUDE (is_exported),
       count(*) FILTER (is_exported) AS n_exported, count(*) FILTER (NOT is_exported) AS n_stored
FROM (
    SELECT * EXCLUDE (file_name), true AS is_exported FROM ingested
    UNION ALL BY NAME
    SELECT *, false AS is_exported FROM clean_readings
)
GROUP BY ALL

SELECT location, day, count(DISTINCT file_name) AS n_files, count(*) AS n_rows, max(energy) AS peak,
       coalesce(sum(total_lmp), 0) AS total_cost
FROM ingested
GROUP BY ALL

SELECT location, coalesce(sum(total_lmp), 0) AS total_cost FROM selected GROUP BY location

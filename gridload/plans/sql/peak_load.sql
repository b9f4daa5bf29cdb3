SELECT location, max(energy) AS peak FROM selected GROUP BY location

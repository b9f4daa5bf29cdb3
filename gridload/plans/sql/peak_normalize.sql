SELECT *, energy / nullif(max(energy) OVER (PARTITION BY location), 0) AS peak_fraction
FROM selected

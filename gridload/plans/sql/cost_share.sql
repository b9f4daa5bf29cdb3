SELECT *, total_lmp / nullif(sum(total_lmp) OVER (PARTITION BY location), 0) AS energy_cost_pct
FROM selected

SELECT *,
       coalesce(position / nullif(n - 1, 0), 0) AS ldc_index,
       energy / nullif(peak, 0) AS peak_fraction
FROM ranked_loads

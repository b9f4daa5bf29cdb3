-- Each step finds the cheapest way to cover a zone's first days with one segment more.
WITH RECURSIVE splits AS (
    SELECT location, n_days, 1e-6 + 0.02 * sse AS penalty, n_before AS n_covered,
           0::DOUBLE AS cost, [n_before] AS cuts
    FROM stretch_lines WHERE n_before = 0 AND n_through = n_days
    UNION ALL
    SELECT location, n_days, penalty, n_through, min(cost + sse + penalty),
           first(list_append(cuts, n_through) ORDER BY cost + sse, cuts)
    FROM splits JOIN stretch_lines USING (location, n_days)
    WHERE n_before = n_covered
    GROUP BY location, n_days, penalty, n_through
), cheapest AS (
    SELECT location, first(cuts ORDER BY cost, cuts) AS cuts
    FROM splits WHERE n_covered = n_days GROUP BY location
)
SELECT * FROM stretch_lines
JOIN (SELECT location, unnest(cuts[:-2]) AS n_before, unnest(cuts[2:]) AS n_through FROM cheapest)
    USING (location, n_before, n_through)

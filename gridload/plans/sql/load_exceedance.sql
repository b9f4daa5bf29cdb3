SELECT location, "percent", count(*) FILTER (peak_fraction >= "percent" / 100) AS n_at_or_above,
       n_at_or_above / count(*) AS time_share
FROM (SELECT *, unnest(range(0, 101, 5))::INT AS "percent" FROM curves WHERE peak > 0)
GROUP BY location, "percent"

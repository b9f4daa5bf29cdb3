SELECT h.file_name, h.missing_columns, count(verdict) AS n_lines,
       count(*) FILTER (verdict = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (verdict = 'bad_time') AS n_bad_time,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM export_headers h LEFT JOIN export_verdicts USING (file_name)
GROUP BY ALL

SELECT f.file_name, coalesce(h.fields, []) AS names, required,
       [name FOR name IN required IF NOT list_contains(coalesce(h.fields, []), name)]
           AS missing_columns
FROM (SELECT file_name,
             ['Location', 'datetime_hourly', 'day', 'hour', 'energy', 'energy_normalized', 't_f',
               'lmp', 'total_lmp'] AS required
      FROM reading_files) f
LEFT JOIN export_fields h ON h.file_name = f.file_name AND h.line_number = 1

-- The lines after each header, with the text of the nine required columns in their usual order.
SELECT file_name, missing_columns, coalesce(len(fields) = len(names), false) AS well_shaped,
       [CASE WHEN cell NOT IN ('', 'NA', 'N/A', '#N/A', 'NaN', 'nan', 'NULL', 'null') THEN cell END
        FOR cell IN [fields[list_position(names, name)] FOR name IN required]] AS texts
FROM export_fields JOIN export_headers USING (file_name)
WHERE line_number > 1

-- The non-empty lines of every export, numbered from 1. Broken quoting gives null fields.
SELECT file_name, line_number,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (
        SELECT file_name, [
                   piece
                   FOR piece IN regexp_split_to_array(
                       regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$')
                   IF piece <> ''
               ] AS lines
        FROM reading_files))

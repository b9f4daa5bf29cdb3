WITH spellings AS (
    SELECT location, count(*) AS n_rows,
           [CASE WHEN c BETWEEN '！' AND '～' THEN chr(unicode(c) - 65248) ELSE c END
            FOR c IN regexp_extract_all(nfc_normalize(location), '[^\s\pZ]')] AS letters
    FROM readings
    WHERE location IS NOT NULL
    GROUP BY location)
SELECT location, first(location) OVER (alike ORDER BY n_rows DESC, location) AS usual_location,
       n_rows, n_rows / sum(n_rows) OVER alike AS row_share
FROM spellings
WINDOW alike AS (PARTITION BY lower(array_to_string(letters, '')))
QUALIFY location <> usual_location

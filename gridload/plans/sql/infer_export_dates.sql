WITH written AS (
    SELECT file_name, unnest([t FOR t IN texts[2:3] IF t IS NOT NULL]) AS value
    FROM export_texts
    WHERE well_shaped AND len(missing_columns) = 0),
trials AS (
    SELECT file_name, value, unnest(range(5)) AS place,
           unnest(['yyyy-MM-dd', 'yyyy/M/d', 'yyyyMMdd', 'M/d/yyyy', 'd/M/yyyy']) AS spelling,
           unnest(['\d{4}-\d\d-\d\d', '\d{4}/\d\d?/\d\d?', '\d{8}', '\d\d?/\d\d?/\d{4}',
                   '\d\d?/\d\d?/\d{4}']) AS shape
    FROM written),
dates AS (
    SELECT *, regexp_extract(
               value, '^(' || shape || ')([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?$', 1) AS part,
           [try_strptime(part, '%Y-%m-%d'), try_strptime(part, '%Y/%m/%d'),
            try_strptime(part, '%Y%m%d'), try_strptime(part, '%m/%d/%Y'),
            try_strptime(part, '%d/%m/%Y')][place + 1]::DATE AS date
    FROM trials),
tallies AS (
    SELECT file_name, spelling, count(*) AS n_values, count(date) AS n_read,
           min(date) AS first_date, max(date) AS last_date,
           count(*) OVER (PARTITION BY file_name, n_read) AS n_equal
    FROM dates
    GROUP BY file_name, spelling, place
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY n_read DESC, place) = 1)
SELECT file_name, if(n_read > 0, spelling, NULL) AS date_format, coalesce(n_values, 0) AS n_values,
       coalesce(n_read, 0) AS n_read, first_date, last_date,
       coalesce(n_read > 0 AND n_equal > 1, false) AS ambiguous
FROM reading_files LEFT JOIN tallies USING (file_name)

-- The readings of the reporting year.
SELECT * FROM clean_readings WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'

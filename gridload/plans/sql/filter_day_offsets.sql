SELECT * FROM clean_readings WHERE day - DATE '2021-01-01' BETWEEN 0 AND 364

SELECT * FROM clean_readings WHERE location IN ('VT', 'NEMA')

SELECT * FROM selected_pairs WHERE location IN ('VT', 'NEMA')

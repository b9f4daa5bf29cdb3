SELECT * FROM clean_readings

SELECT * FROM merged_readings

SELECT * FROM clean_readings WHERE t_f IS NOT NULL AND energy_normalized IS NOT NULL

SELECT * FROM temperature_grid

SELECT * FROM zone_lines

SELECT * FROM pair_lines

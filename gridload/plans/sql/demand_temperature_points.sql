SELECT location, t_f, energy_normalized FROM selected

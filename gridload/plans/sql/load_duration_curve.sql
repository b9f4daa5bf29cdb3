SELECT location, position, energy, ldc_index, peak_fraction FROM curves

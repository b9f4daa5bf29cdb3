SELECT location, position, energy, ldc_index FROM curves

SELECT location, position, energy FROM ranked_loads

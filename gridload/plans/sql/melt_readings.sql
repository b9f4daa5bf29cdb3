SELECT *
FROM clean_readings
UNPIVOT INCLUDE NULLS (value FOR variable IN (energy, energy_normalized, t_f, lmp, total_lmp))

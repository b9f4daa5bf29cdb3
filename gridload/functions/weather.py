"""Heating and cooling degrees derived from temperature."""

from pyspark.sql import Column

from gridload.functions.numbers import clamp

# Base temperatures for heating and cooling, in degrees Fahrenheit.
_HEATING_BELOW, _COOLING_ABOVE = 60.0, 65.0
# Real weather stays within this cap, which keeps a faulty sensor from dominating a model.
_MAX_DEGREES = 100.0


def heating_degrees(temp_f: Column) -> Column:
    """Return the degrees below the heating threshold, or null if the temperature is null."""
    return clamp(_HEATING_BELOW - temp_f, 0.0, _MAX_DEGREES)


def cooling_degrees(temp_f: Column) -> Column:
    """Return the degrees above the cooling threshold, or null if the temperature is null."""
    return clamp(temp_f - _COOLING_ABOVE, 0.0, _MAX_DEGREES)

"""DataFrame-to-DataFrame transformations.

Missing measures must be null, which ``gridload.sources.tables.conform_to_schema`` ensures. Zones
are matched exactly, and a null location is treated as its own zone unless documented otherwise.
"""

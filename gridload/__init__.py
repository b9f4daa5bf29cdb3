"""Hourly electricity load, price and temperature analytics on Spark.

- ``functions``: column expressions.
- ``sources``: reading input tables and CSV exports, and storing results.
- ``operators``: DataFrame transformations.
- ``models``: estimators that are trained or solved iteratively.
- ``plans``: batch jobs, each a function that takes a session and a data directory.
- ``streaming``: streaming jobs.
"""

__version__ = "0.1.0"

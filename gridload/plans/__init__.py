"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds equivalent plain SQL queries for the tests.
"""

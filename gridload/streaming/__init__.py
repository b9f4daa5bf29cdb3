"""Structured Streaming jobs.

Each job takes a session, a data directory and an output directory, processes all available input,
and returns its stored table. Rerunning with the same output directory resumes where it left off.
With ``every`` (such as ``"1 minute"``), the job keeps running at that trigger interval.

No watermark is set, because corrections and redeliveries can arrive arbitrarily late and must still
be applied exactly once. State therefore belongs on disk; ``gridload.session`` stores it in RocksDB.

The ``sql`` directory contains the reference queries that the tests use to verify the final results.
"""

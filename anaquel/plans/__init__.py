"""Runnable jobs that connect the operators to storage.

A job takes a Spark session and a data directory and returns its result. The directory either holds
source ``NAME.parquet`` tables or is a lakehouse root. Jobs that write tables also take ``root``,
the target lakehouse, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``.sql`` file next to a job defines the same result in plain SQL, and the tests compare the two.
"""

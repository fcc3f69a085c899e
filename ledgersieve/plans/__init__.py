"""Runnable jobs and reports. Each takes a SparkSession and the location of the input tables.

A job also takes an ``output`` warehouse, writes its tables there and returns what it wrote. Without
one it writes to a new directory under ``spark.checkpoint.dir``. A report only returns a DataFrame.

The ``.sql`` file of the same name is a DuckDB reference implementation used by the tests.
"""

"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

A data directory contains a store along with ``cell_counts.parquet``, ``count_files.parquet`` and
``cohorts.parquet``. It is read-only: a query that modifies tables works on a copy, and one that
produces output writes it to a new directory under ``spark.checkpoint.dir`` and reads it back as its result.
"""

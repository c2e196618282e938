"""Jobs and reports as ``(spark, data_dir)`` functions over a directory of Parquet snapshots.

The snapshots are defined in :mod:`chesslake.sources.datasets` and are read-only. Jobs write their
output to a new lake under ``spark.checkpoint.dir``, which is only cleaned up if the call runs
inside a :func:`chesslake.scratch.workspace`.

A companion ``<module>_sql`` module provides equivalent DuckDB SQL wherever the results can be
expressed in SQL. It favors clarity over scalability and is the reference implementation in tests.
"""

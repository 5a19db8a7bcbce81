"""End-to-end jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns its result. Jobs that also write files take an
``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Each ``*_sql`` module
reimplements the corresponding module in DuckDB SQL, as an independent reference for the tests.
"""

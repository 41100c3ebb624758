"""Predefined queries over a snapshot, each a function of ``(spark, data_dir)``.

A plan runs operators or a job on the tables in ``data_dir`` and returns the result. Jobs write to
a new store under ``spark.checkpoint.dir``, and streaming jobs read from a replay, so the snapshot
is never modified. Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, which
assume a UTC session time zone; the tests compare the two.
"""

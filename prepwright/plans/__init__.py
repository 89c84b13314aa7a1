"""Batch jobs over the property, customer and flower tables.

Each module lists its jobs in ``JOBS``, which the CLI exposes as subcommands.

Every job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory of Parquet
tables or a database. Jobs that write tables take an ``output`` directory, and jobs that read through
a cache take a ``cache`` directory; each defaults to a new directory in the shared scratch space.

The ``*_sql`` modules define equivalent DuckDB reference queries, which the tests compare with the jobs.
"""

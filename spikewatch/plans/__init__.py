"""Named queries over a directory of Parquet tables.

Every query is a function of ``(spark, sf_dir)``, where ``sf_dir`` contains one ``<table>.parquet``
file or directory per table in :mod:`spikewatch.sources.schemas`. Queries that run a job write to a
new directory under ``spark.checkpoint.dir`` and return the stored rows.

The ``*_sql`` module next to each query module provides reference implementations in plain DuckDB
SQL. The tests compare the results of the two.
"""

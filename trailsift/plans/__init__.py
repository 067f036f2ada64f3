"""Predefined queries over a data directory containing the tables in ``trailsift.sources.tables.SCHEMAS``.

Every query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
outputs to scratch directories; call the job directly to keep them. The ``*_sql`` modules provide reference
implementations in plain DuckDB SQL, which are not designed to scale, and the tests compare the queries against them.
"""

"""Predefined queries: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` contains the Parquet tables. Queries that run a full job write the job's files to the
session's scratch folder. The ``*_sql`` modules provide independent DuckDB SQL implementations,
which the tests use as a reference.
"""

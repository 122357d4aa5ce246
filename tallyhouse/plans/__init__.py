"""Predefined plans that run each job and report on a directory of Parquet snapshots.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans never modify the
snapshots: those that write data use a sandbox warehouse under the shared scratch directory and
read their result back from there.

Where an exact result can be defined, a ``*_SQL`` constant next to the plan holds the DuckDB
reference query that the tests compare the plan against.
"""

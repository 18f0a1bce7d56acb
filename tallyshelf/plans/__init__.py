"""Predefined queries. Each takes a SparkSession and a data directory and returns one DataFrame.

They compose sources, operators, jobs and streams with default settings. Time-dependent queries
take an `as_of`. Queries that write take an `output_dir`, which defaults to a scratch directory
kept for the lifetime of the application. `sql/` contains reference SQL for most queries.
"""

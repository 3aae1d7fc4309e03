"""Predefined queries over a directory of shop tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that run
a job direct its output to a scratch directory. Each module has a companion ``_sql`` module with
brute-force DuckDB reference queries, which the tests use to verify the results.
"""

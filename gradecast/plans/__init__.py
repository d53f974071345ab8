"""Batch jobs for the school records.

Each report takes a SparkSession and the input table directory, and returns a DataFrame. Reports that write their result
also take an ``output_dir``. If a report can be expressed in plain SQL, the corresponding ``*_sql`` module holds the
DuckDB reference query that the tests compare it against.
"""

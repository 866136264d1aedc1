"""Batch jobs. Each takes a session and a data directory and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a scratch directory.
Each job module's ``*_sql`` counterpart defines equivalent DuckDB reference queries for the tests.
"""

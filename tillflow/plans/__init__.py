"""Predefined pipelines that run on a directory of stored shop tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Streaming plans replay
the stored tables through the real job and read back its output. Each plan module has a matching
``*_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""

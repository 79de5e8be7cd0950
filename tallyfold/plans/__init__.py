"""Batch jobs and queries.

Functions that take ``(spark, data_dir)`` are predefined queries over a directory of
``NAME.parquet`` tables (see ``tallyfold.schemas``). The other functions take DataFrames or paths.
Each ``*_sql`` module contains the DuckDB reference SQL that the tests use to validate the
corresponding module's results.
"""

"""Batch jobs.

Each module defines DataFrame transformations, followed by the jobs that apply them to a directory
of tables. Jobs take ``(spark, data_dir)``. A module ``x_sql`` holds the DuckDB reference queries
that the tests use to verify the results of ``x``.
"""

"""Batch jobs.

Each module defines DataFrame transformations, then the ``(spark, data_dir)`` entry points that run them on a directory
of recorded tables, and finally ``*_SQL`` constants with the DuckDB reference queries used to test those jobs.
"""

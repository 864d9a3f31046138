"""Structured Streaming jobs.

Each module defines restartable streams that take their source, tables and checkpoint as arguments, followed by the
``(spark, data_dir)`` jobs that run them over a directory of recorded tables. It ends with ``*_SQL`` constants, the
DuckDB reference queries that the tests compare those jobs against.

The jobs share optional parameters for long-running use: ``work_dir`` persists tables and checkpoints between runs,
``source`` is a live topic to read instead of the recorded one, ``pace`` is the trigger policy that keeps the job
running, and ``max_delay`` is the watermark delay, which bounds state by dropping rows that arrive later than that.
"""

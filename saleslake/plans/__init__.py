"""Runnable jobs: each reads its inputs, runs operators and writes or returns its result.

Functions taking ``(spark, tables_dir)`` read the lake's tables from ``tables_dir`` (one
``<name>.parquet`` dataset per table); jobs that write take their output folders as
arguments or create a fresh folder below the session's checkpoint root.
"""

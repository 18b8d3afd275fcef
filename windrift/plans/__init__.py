"""Runnable jobs over stored tables: each takes ``(spark, table_dir)`` and returns a DataFrame.

``table_dir`` holds ``ticks.parquet``, ``device_signals.parquet`` and
``log_messages.parquet``.  Jobs whose result is also printed or reported write
those outputs under a fresh folder of the session's checkpoint root and return
the stored result.  Each job has beside it, as a constant, DuckDB SQL that
states the same result over the same tables for testing.
"""

"""Structured Streaming jobs that update results incrementally as event files arrive.

Each job is a ``StreamJob`` and can run continuously. Its ``(spark, data_dir)`` entry point is intended for
scheduled runs: it processes new files in ``inbox`` and returns the current result. Without an inbox, it backfills
by replaying the historical events in ``data_dir`` in several deliveries.
"""

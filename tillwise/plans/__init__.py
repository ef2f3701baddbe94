"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Thresholds are keyword
arguments. Jobs that write output also accept ``output_dir``, which defaults to a new subdirectory
of the shared work directory.
"""

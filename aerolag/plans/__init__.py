"""Batch jobs, organized by domain.

A job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that write output also take
``out_dir``. Their transformation steps take and return DataFrames and can be used independently.
"""

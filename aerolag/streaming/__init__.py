"""Structured Streaming jobs.

Each takes ``(spark, data_dir, out_dir)`` like a batch job, processes the available data, and returns the
table it maintains. Rerunning with the same ``out_dir`` resumes from where the previous run stopped.
"""

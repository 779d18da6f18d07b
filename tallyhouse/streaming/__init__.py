"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_`` function returns the running query. By default it processes all available data and
stops, which suits scheduled runs; with ``every`` (such as ``"1 minute"``) it keeps running on that
trigger interval. Restarting a job on the same store resumes from its checkpoint.
"""

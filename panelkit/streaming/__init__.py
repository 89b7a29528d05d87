"""Structured Streaming jobs that update a stored table as Parquet files arrive.

Each ``start_`` function takes a stream from ``files.read_file_stream`` and a table, and returns the
running query. Restarting it on the same table resumes from its checkpoint.
"""

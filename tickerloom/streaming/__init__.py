"""Streaming jobs that incrementally update stored tables as new files land in an input folder.

Each call processes all available files in micro-batches and returns the table. Calling it again
with the same ``store_dir`` resumes where the previous run stopped. Late data is never dropped:
state bounded by the date range is kept in Spark's state store, while state that grows with the
row count is kept in tables, from which each batch reads only the subset it affects.
"""

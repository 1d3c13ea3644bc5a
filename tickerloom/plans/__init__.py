"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write also take ``store_dir``; see :class:`tickerloom.sources.store.Store`. Each ``*_sql``
module holds DuckDB reference queries that the tests use to verify the corresponding job module.
"""

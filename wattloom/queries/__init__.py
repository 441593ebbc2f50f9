"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A query that runs a write job sends its output to a new scratch directory and returns the stored result. The
``*_sql`` modules define equivalent DuckDB SQL queries, which the tests use as a reference.
"""

# Number of batches an archived feed is split into when replayed through an incremental or streaming job.
REPLAY_BATCHES = 3

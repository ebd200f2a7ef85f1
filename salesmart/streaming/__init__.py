"""Structured Streaming jobs over landed sales and returns.

Every job reads a folder (or glob) of landed Parquet files with a declared
schema, keeps its progress and operator state in a checkpoint folder, and
writes through an exactly-once sink, so it can be stopped and restarted
without losing or repeating rows.
"""

"""Readers and writers: raw tables in, Parquet and CSV tables out."""

from salesmart.sources.tables import read_table, read_tables, read_csv_table
from salesmart.sources.sinks import (
    write_parquet,
    write_partitioned_parquet,
    write_csv,
    read_partitioned_parquet,
)

__all__ = [
    "read_table",
    "read_tables",
    "read_csv_table",
    "write_parquet",
    "write_partitioned_parquet",
    "write_csv",
    "read_partitioned_parquet",
]

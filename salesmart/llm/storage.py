"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from ..session import scratch_dir

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows as Parquet to a new folder under ``spark.checkpoint.dir`` and read them back.

    Cuts the lineage: what follows survives lost executors without repeating
    the work behind these rows, and reads the same rows each time.
    """
    path = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what ``stored`` wrote for these tables.  Nothing that is still to be computed may read them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)

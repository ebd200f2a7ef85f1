"""Writers for the silver and gold layers.

Every write replaces the previous copy of its table (``overwrite``), so a rerun
on the same input leaves the same files.  Partitioned writes first cluster the
rows by the partition columns, so each task writes few files per partition
instead of one small file per partition per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder on its (Hadoop) file system holds data; what an unfinished first write left does not count."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return False
    found, root = files.listFiles(folder, True), files.makeQualified(folder).toString()
    while found.hasNext():
        inside = found.next().getPath().toString()[len(root) :]
        if not any(part.startswith(("_", ".")) and "=" not in part for part in inside.strip("/").split("/")):
            return True
    return False


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table (Snappy compressed)."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_partitioned_parquet(
    df: DataFrame, path: str, by: Sequence[str] = ("year", "month"), clustered: bool = False
) -> None:
    """Replace a Parquet table partitioned by ``by``.

    The ``rebalance`` hint clusters rows by the partition columns, and AQE
    splits a large partition value into advisory-size tasks and merges small
    ones, so each partition gets a few right-sized files at any data size.
    ``clustered`` says that the rows already come like that.
    """
    (
        (df if clustered else df.hint("rebalance", *by))
        .write.mode("overwrite")
        .option("compression", "snappy")
        .partitionBy(*by)
        .parquet(path)
    )


def read_partitioned_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned table back; partition columns come back last.

    Type inference of partition values is kept on so that ``year`` and
    ``month`` come back as integers; a null partition value comes back null.
    """
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a folder of headered CSV parts (no row index is written).

    Leading and trailing spaces are kept (Spark's CSV writer trims them by
    default), so padded text such as ``'Completed '`` reads back unchanged.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

"""Names, empty marker files and passing tables in any file system that Spark reaches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from botscope.session import fresh_path


def _open(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def file_status(spark: SparkSession, path: str):
    """The Hadoop status of a file or folder, None where there is none."""
    files, at = _open(spark, path)
    return files.getFileStatus(at) if files.exists(at) else None


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder in ascending order; none for a file or a missing folder."""
    status = file_status(spark, folder)
    if status is None or not status.isDirectory():
        return []
    files, at = _open(spark, folder)
    return sorted(entry.getPath().getName() for entry in files.listStatus(at))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; nothing happens if it exists."""
    files, at = _open(spark, path)
    files.createNewFile(at)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like :func:`botscope.session.written`, for tables that only the steps within it read; they are removed at its end."""
    root, made = fresh_path(spark, "passing"), []

    def written(df: DataFrame, purpose: str) -> DataFrame:
        made.append(f"{root}/{len(made)}-{purpose}")
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield written
    finally:
        files, at = _open(spark, root)
        files.delete(at, True)

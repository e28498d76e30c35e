"""Stored tables that are replaced as a whole: features, corpus splits, profiles and predictions.

A snapshot keeps every version in a folder of its own.  A version counts once a marker
names it, which is the last step of a write, so readers see the whole former version
until the whole new one is there, and a write that fails half-way changes nothing::

    <path>/version-<id>/...           the rows of one version
    <path>/_versions/<number>-<id>    marks a version as complete; the highest number is current

Former versions stay readable; delete their folders when no job needs them any more.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from botscope.sources.files import mark, names_in


def _normalise(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    return posixpath.normpath(p)


def same_location(a: str, b: str) -> bool:
    """True when two paths name the same location (ignoring a 'file:' scheme)."""
    return _normalise(a) == _normalise(b)


def refuse_own_source(dst: str, source: str | None) -> None:
    """Raise when a job would replace the table it reads."""
    if source is not None and same_location(dst, source):
        raise ValueError(f"destination {dst!r} is the source being read; choose another path")


def gathered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with equal ``columns`` brought together, so that a partitioned write makes few files per folder.

    Adaptive execution splits a large folder over several tasks and puts small ones into one.
    """
    return df.hint("rebalance", *columns)


def versions(spark: SparkSession, path: str) -> list[str]:
    """Ids of a snapshot's complete versions, the current one last."""
    return [name.split("-", 1)[1] for name in names_in(spark, f"{path}/_versions")]


def write_snapshot(df: DataFrame, path: str, source: str | None = None, partition_by: list[str] | None = None) -> None:
    """Make ``df`` the current version of the table at ``path``; a ``path`` equal to ``source`` is refused."""
    refuse_own_source(path, source)
    spark, version = df.sparkSession, uuid.uuid4().hex
    rows = gathered(df, partition_by).write.partitionBy(*partition_by) if partition_by else df.write
    rows.parquet(f"{path}/version-{version}")
    markers = names_in(spark, f"{path}/_versions")
    number = int(markers[-1].split("-", 1)[0]) + 1 if markers else 0
    mark(spark, f"{path}/_versions/{number:012d}-{version}")


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | str | None = None, version: str | None = None
) -> DataFrame:
    """The current version of a snapshot, or an earlier one by its id; a plain Parquet table is read as it is."""
    reader = spark.read.schema(schema) if schema else spark.read
    complete = versions(spark, path)
    if version is None and not complete:
        return reader.parquet(path)
    return reader.parquet(f"{path}/version-{version or complete[-1]}")

"""Session settings and shared storage locations.

Every job pins the session time zone to UTC so that zoneless text times and
calendar bucketing mean the same thing on every machine.  Intermediate tables,
stream checkpoints and saved models go under the folder the cluster names in
``spark.checkpoint.dir``; a private temporary folder is used only when that
setting is absent (a local session).
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Read and render every zoneless time in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` as the cluster sets it.  Only a local
    session started without it gets a private temporary folder; on a cluster a
    missing setting is an error, because executors share no local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="botscope-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the stored copy.

    This ends the lineage: later steps read the stored rows, and a lost
    executor does not send the work back to the original inputs.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def kept_partitioning(spark: SparkSession) -> Iterator[None]:
    """Within it, :func:`stored` rows keep their partitioning, so a later join on the same key does not shuffle them.

    Spark forgets how a stored table is partitioned when its plan was adaptive, so adaptive
    execution is off.  For repeated joins of one table whose keys are not skewed.
    """
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes what a query shuffled as soon as the query ends.

    For jobs of many steps that go on from :func:`written` tables, so that the disk holds the
    shuffles of one step at a time.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Within it, a task looks up many files; a stream that starts with thousands of them would else run a task for each."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the shared root for one run's output."""
    return f"{shared_root(spark)}/botscope/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared root and continue from that table."""
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

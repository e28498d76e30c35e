"""Change logs: what every micro-batch of a stream changed, folded into a base table from time to time.

    <path>/batch=<number>/...     the rows that one batch changed
    <path>/_base/<number>-<id>/   all batches up to a number, folded
    <path>/_folded/<number>-<id>  marks a base as complete

A retried batch overwrites its own folder, so the log holds each batch once.  Readers open
the newest base and the batches after it, however long the stream has been running.  Folders
that a base has taken in are no longer read and may be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from botscope.sources.files import mark, names_in

FOLD_AFTER = 50  # batches that a reader opens besides the base, at most


def newest(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A fold that keeps the last logged version of every key."""

    def fold(logged: DataFrame) -> DataFrame:
        rest = [c for c in logged.columns if c not in (*keys, "batch")]
        best = logged.groupBy(*keys).agg(F.max(F.struct("batch", *rest)).alias("_last"))
        return best.select(*keys, "_last.*").select(*logged.columns)

    return fold


@dataclass(frozen=True)
class ChangeLog:
    """The log at ``path`` of rows with ``schema``.

    ``fold`` takes logged rows with the number of their ``batch`` and returns fewer rows
    with the same columns that say the same; it must accept rows that it returned before.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]
    fold_after: int | None = None

    def _batches(self) -> list[int]:
        return sorted(int(name.split("=")[1]) for name in names_in(self.spark, self.path) if name.startswith("batch="))

    def _base(self) -> tuple[int, str | None]:
        complete = names_in(self.spark, f"{self.path}/_folded")
        return (int(complete[-1].split("-")[0]), f"{self.path}/_base/{complete[-1]}") if complete else (-1, None)

    def rows(self, before: int | None = None) -> DataFrame:
        """All that batches have logged, or those with a number below ``before``, with their ``batch``."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        last, base = self._base()
        new = [i for i in self._batches() if i > last and (before is None or i < before)]
        rows = self.spark.read.schema(schema).parquet(base) if base else self.spark.createDataFrame([], schema)
        if new:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            rows = rows.unionByName(reader.parquet(*[f"{self.path}/batch={i}" for i in new]))
        return rows

    def current(self) -> DataFrame:
        """What the log says now, without batch numbers."""
        return self.fold(self.rows()).select(*self.schema.names)

    def write(self, rows: DataFrame, batch: int) -> None:
        """Log the rows of a batch.  All earlier batches are complete by then, so they can be folded."""
        last, _ = self._base()
        waiting = [i for i in self._batches() if last < i < batch]
        if len(waiting) >= (self.fold_after or FOLD_AFTER):
            name = f"{waiting[-1]:012d}-{uuid.uuid4().hex}"
            self.fold(self.rows(before=batch)).write.parquet(f"{self.path}/_base/{name}")
            mark(self.spark, f"{self.path}/_folded/{name}")
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

"""Reading document texts inside Arrow-fed tasks, and identifying document rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BATCH_BYTES = 32 << 20


def bound_batches(spark: SparkSession, max_bytes: int = MAX_BATCH_BYTES) -> None:
    """Cut Arrow batches by size as well as by rows, so that very long texts do not add up in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column, with null as the empty text."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def as_texts(column: pa.Array) -> list[str]:
    """The strings of a text column, with null as the empty text."""
    return ["" if x is None else x for x in column.to_pylist()]


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the id and the text, whatever else ``docs`` carries."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def change_rows(docs: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]) -> DataFrame:
    """Filter or rewrite whole rows of ``docs`` in place, without moving texts between tasks.

    ``start`` runs once per task and returns the function that changes each batch.
    """
    bound_batches(docs.sparkSession)

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(start(), batches)

    return docs.mapInArrow(changed, docs.schema)


def row_key() -> Column:
    """Tells rows apart that share an id but not the text; rows equal in both share the key."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def in_bucket(column: str, modulus: int, remainder: int) -> Column:
    """True where crc32 of the id, written as text, leaves ``remainder``: a stable random split."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % modulus == remainder, F.lit(False))

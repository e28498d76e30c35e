"""Line dedup that grows with every delivery of documents and can be undone document by document.

The index keeps, in shared storage, one reference for every line that a document
holds.  Cuckoo filters, one per shard of the lines' hashes, tell a new delivery which
of its lines may be known, so that a line is only looked up among the references of
earlier documents if it is likely to be there.  References are exact: they decide how
many documents hold a line, which document keeps it, and when a fingerprint may leave
its filter because no document holds such a line any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botscope.llm.cuckoo import CuckooFilter
from botscope.llm.texts import as_bytes, bound_batches, id_and_text
from botscope.session import written

MIN_CHARACTERS = 10
SPACE = b" \t\n\x0b\x0c\r"
LINES_PER_SHARD = 100_000
NO_ID = np.iinfo(np.int64).min  # stands for a null id, the smallest of all

LINE = ["high", "low"]  # the two halves of a line's 128-bit digest
CELL = ["shard", "print"]  # a shard and the fingerprint that a line has in its filter


def comparable(line: bytes) -> bytes | None:
    """What makes lines equal: no white space around them, no difference in case; None for a short line."""
    key = line.strip(SPACE).lower()
    long_enough = len(key) >= MIN_CHARACTERS and (key.isascii() or len(key.decode(errors="replace")) >= MIN_CHARACTERS)
    return key if long_enough else None


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def line_references(docs: DataFrame) -> DataFrame:
    """(doc_id, high, low) for every different line of every document, short lines left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = as_bytes(b.column("text"))
            held = [{_digest(k) for line in t.split(b"\n") if (k := comparable(line))} for t in texts]
            ids = b.column("doc_id").fill_null(NO_ID).to_numpy()
            halves = np.frombuffer(b"".join(d for lines in held for d in lines), np.int64).reshape(-1, 2)
            owners = np.repeat(ids, [len(lines) for lines in held])
            yield pa.RecordBatch.from_arrays([*map(pa.array, (owners, halves[:, 0].copy(), halves[:, 1].copy()))], ["doc_id", *LINE])

    bound_batches(docs.sparkSession)
    return id_and_text(docs).mapInArrow(read, "doc_id long, high long, low long")


def _cell(shards: int) -> list[Column]:
    """The columns of CELL, from the halves of a digest."""
    shard = F.pmod("high", F.lit(shards)).cast("int").alias("shard")
    return [shard, F.greatest(F.col("low").bitwiseAND(0xFFFFFFFF), F.lit(1)).alias("print")]


def _changed_filters(cells: DataFrame, filters: DataFrame | None, remove: bool = False) -> DataFrame:
    """Add lines to their shards' filters, or remove fingerprints from them.

    ``cells`` has the columns of LINE and CELL.  The result holds the new filters (shard,
    filter), and the digests of those added lines whose fingerprint was there before.
    """
    spark = cells.sparkSession
    filters = spark.createDataFrame([], "shard int, filter binary") if filters is None else filters

    def change(lines: pa.Table, stored: pa.Table) -> pa.Table:
        shard = (lines if lines.num_rows else stored).column("shard")[0].as_py()
        cuckoo = CuckooFilter(stored.column("filter")[0].as_py() if stored.num_rows else b"")
        prints = lines.column("print").to_numpy().astype(np.uint32)
        known = np.zeros(len(prints), bool)
        if remove:
            cuckoo.remove(np.unique(prints))
        else:
            known = cuckoo.contains(prints)
            cuckoo.add(prints)
        found = lines.select(LINE).filter(pa.array(known))
        out = {c: pa.concat_arrays([pa.nulls(1, pa.int64()), *found.column(c).chunks]) for c in LINE}
        blank = pa.nulls(found.num_rows, pa.binary())
        return pa.table(
            {"shard": pa.array([shard] * (1 + found.num_rows), pa.int32()), **out}
            | {"filter": pa.concat_arrays([pa.array([cuckoo.to_bytes()], pa.binary()), blank])}
        )

    both = cells.groupBy("shard").cogroup(filters.groupBy("shard"))
    return written(both.applyInArrow(change, "shard int, high long, low long, filter binary"), "line-filters")


@dataclass(frozen=True)
class LineIndex:
    """The lines of all documents added and not removed since; every change gives a new index and leaves the old one usable."""

    spark: SparkSession
    shards: int = 0
    changes: tuple[DataFrame, ...] = ()  # references with ``change`` 1 (added) or -1 (removed)
    met_again: tuple[DataFrame, ...] = ()  # digests of all lines that may be in several documents
    filters: DataFrame | None = None

    def references(self, only: DataFrame | None = None) -> DataFrame:
        """(doc_id, high, low) of the documents in the index, once each; ``only`` picks lines by columns it shares with them."""
        rows = reduce(DataFrame.unionByName, self.changes).select("*", *_cell(self.shards))
        if only is not None:
            # Dealt by document, as one line may be in a large share of them.
            rows = rows.join(only, only.columns, "left_semi").repartition("doc_id")
        return rows.groupBy("doc_id", *LINE, *CELL).agg(F.sum("change").alias("times")).where("times > 0").drop("times")

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with further documents; one that is added twice has to be removed twice."""
        new = written(line_references(docs).withColumn("change", F.lit(1)), "line-references")
        index = replace(self, changes=(*self.changes, new))
        held = sum(c.count() for c in index.changes)
        needed = 1 + held // LINES_PER_SHARD
        if needed > 4 * self.shards:  # the filters are made anew, in more shards
            index = replace(index, shards=2 * needed, filters=None)
            new = index.references() if self.changes else new
        lines = written(new.groupBy(*LINE).agg((F.count(F.lit(1)) > 1).alias("several")).select("*", *_cell(index.shards)), "lines")
        changed = _changed_filters(lines.drop("several"), index.filters)
        again = lines.where("several").select(*LINE).unionByName(changed.where("high IS NOT NULL").select(*LINE))
        return replace(
            index, met_again=(*self.met_again, again), filters=changed.where("filter IS NOT NULL").select("shard", "filter")
        )

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is in ``docs``, as if they had never been added."""
        ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")).distinct()
        rows = reduce(DataFrame.unionByName, self.changes).join(ids, "doc_id", "left_semi")
        gone = rows.groupBy("doc_id", *LINE).agg((-F.sum("change")).cast("int").alias("change")).where("change < 0")
        gone = written(gone, "line-references")
        index = replace(self, changes=(*self.changes, gone))
        touched = gone.select(*_cell(self.shards)).distinct()
        dead = touched.join(index.references(touched).select(*CELL), CELL, "left_anti")
        dead = dead.select(*[F.lit(0).cast("long").alias(c) for c in LINE], *CELL)
        changed = _changed_filters(dead, self.filters, remove=True)
        return replace(index, filters=changed.where("filter IS NOT NULL").select("shard", "filter"))

    def repeats(self) -> DataFrame:
        """(doc_id, high, low) for every line that a document shares with one of a smaller id."""
        suspects = reduce(DataFrame.unionByName, self.met_again)
        held = written(self.references(suspects).select("doc_id", *LINE), "shared-lines")
        lines = held.groupBy(*LINE).agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("keeper"))
        shared = written(lines.where("documents > 1"), "line-keepers")  # stored, so that a very common line can be split in the join
        return held.join(shared, LINE).where("doc_id > keeper").select("doc_id", *LINE)

    def clean(self, docs: DataFrame) -> DataFrame:
        """(doc_id, n_lines, n_dropped, kept): texts of indexed documents without lines that an earlier document keeps.

        Of the documents that share a line, the one with the smallest id keeps all its copies.
        A null text is one empty line.  Rows that share an id count as one document, rows
        without an id as the first one; an empty table gives no rows.
        """

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                texts, counts = [], []
                for text, drop in zip(as_bytes(b.column("text")), b.column("drop").to_pylist(), strict=True):
                    lines = kept = text.split(b"\n")
                    if drop:
                        gone = {np.array([d["high"], d["low"]], np.int64).tobytes() for d in drop}
                        kept = [x for x in lines if (k := comparable(x)) is None or _digest(k) not in gone]
                    texts.append(b"\n".join(kept))
                    counts.append((len(lines), len(lines) - len(kept)))
                counts = np.array(counts, np.int64).reshape(-1, 2)
                columns = [b.column("doc_id"), pa.array(counts[:, 0].copy()), pa.array(counts[:, 1].copy()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_dropped", "kept"])

        bound_batches(self.spark)
        drops = self.repeats().groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct(*LINE)).alias("drop"))
        texts = id_and_text(docs).join(drops, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("id"), "left")
        return texts.select("doc_id", "text", "drop").mapInArrow(rewrite, "doc_id long, n_lines long, n_dropped long, kept string")


def drop_repeated_lines(docs: DataFrame, deliveries: int = 2) -> DataFrame:
    """What :meth:`LineIndex.clean` leaves of every document, when the documents are added in several deliveries.

    The result is the same for any number of deliveries; each new one is only matched
    with the lines that the filters of the former ones point to.
    """
    index = LineIndex(docs.sparkSession)
    delivery = F.pmod(F.xxhash64("doc_id"), F.lit(deliveries))
    for i in range(deliveries):
        index = index.add(docs.where(delivery == i))
    return index.clean(docs)

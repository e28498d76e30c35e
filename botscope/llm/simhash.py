"""Near-duplicate documents by SimHash, found with ball hashing from both ends.

Two fingerprints that differ in at most 2r bits have a common neighbour within r
bits of each.  So every distinct fingerprint emits all variants within r bits,
fingerprints meet on equal variants, and colliding ones are verified and linked.
A variant can only be shared by the fingerprints within r bits of it, which keeps
every meeting small however many documents are copies: copies share one
fingerprint and are folded into one row before anything is emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botscope.llm.components import connected_components
from botscope.llm.texts import as_bytes, bound_batches, id_and_text, row_key
from botscope.session import written

HASH_SEED = 42


def simhash64(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, A-Z in lower case.

    A bit is set when more than half of the shingle hashes set it.  A text with
    fewer words than a shingle hashes its whole word sequence; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    n = len(words) - k + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, key, fp): the SimHash of every whole text, as a signed 64-bit number; a null text has no words."""
    bound_batches(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([simhash64(t, shingle_words) for t in as_bytes(b.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("key"), pa.array(fps.view(np.int64))], ["doc_id", "key", "fp"])

    return id_and_text(docs).withColumn("key", row_key()).mapInArrow(hashed, "doc_id long, key long, fp long")


def similar_fingerprints(fps: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (fp, other) that join all distinct values of ``fp`` within ``max_distance`` bits of each other.

    ``max_distance`` must be even.  Values meeting on a variant are all within the
    distance of each other, so linking each to the next one keeps them connected
    without emitting every pair.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    flips = [sum(1 << i for i in c) for r in range(max_distance // 2 + 1) for c in combinations(range(64), r)]
    flips = [f - (1 << 64) if f >> 63 else f for f in flips]
    variants = fps.select("fp", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("variant")
    )
    met = variants.withColumn("other", F.lag("fp").over(Window.partitionBy("variant").orderBy("fp")))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_distance
    return met.where(F.col("other").isNotNull() & near).select("fp", "other").distinct()


def _components(fps: DataFrame, row: Column, max_distance: int) -> DataFrame:
    """(fp, first, component): the smallest ``row`` of every fingerprint, and the smallest fingerprint linked to it."""
    nodes = fps.groupBy("fp").agg(F.min(row).alias("first"))
    linked = written(connected_components(similar_fingerprints(nodes, max_distance)), "components")
    return nodes.join(linked, nodes["fp"] == linked["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns (doc_id, fingerprint, component_id): 16 lower-case hex digits, and the
    smallest doc_id reachable over fingerprints at most ``max_distance`` bits apart.
    One row per input row, repeated rows included; null and word-less texts have
    fingerprint zero and link like any other.  Other columns of ``docs`` are ignored.
    """
    fps = written(fingerprints(docs, shingle_words), "fingerprints")
    named = _components(fps, F.col("doc_id"), max_distance)
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_fp = named.join(least, "component").select("fp", "component_id")
    return fps.join(by_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of every near-duplicate component, with all its columns: the one with the smallest doc_id.

    Rows without an id come last, and rows that share the id are told apart by their text.
    Of rows equal in both, any one is kept.
    """
    fps = written(fingerprints(docs, shingle_words), "fingerprints")
    named = _components(fps, _row(F.col("key")), max_distance)
    first = named.groupBy("component").agg(F.min("first").alias("which")).select("which")
    # Repeated rows go before anything is joined, while they are still spread over many tasks.
    rows = docs.select(F.struct("*").alias("row"), _row(row_key()).alias("which")).dropDuplicates(["which"])
    return rows.join(first, "which", "left_semi").select("row.*")


def _row(key: Column) -> Column:
    """Identifies a row by id and text, in the order in which rows are preferred."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), key.alias("key"))

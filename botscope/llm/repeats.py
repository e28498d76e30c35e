"""Exact substring dedup: removes every byte covered by a long string that also starts elsewhere.

A repeated string of ``length`` bytes contains an anchor that depends on its bytes
alone: the gram with the smallest hash among all grams of ANCHOR_BYTES in it.  Equal
strings share their anchor, so only text around equal anchors has to be compared:

1. Every text emits its anchors with a hash of their context, the text that all
   strings with this anchor cover.  Contexts found twice are repeated throughout.
2. Anchors with differing contexts mark where a repeat begins or ends.  One copy of
   each such context is cut out, and a suffix array over blocks of the contexts of
   equal anchors finds the repeated runs; the strings at their ends are then told
   apart byte by byte through a hash of the whole string.
3. Groups of contexts that exceed one array are split, and strings that stayed
   alone within their part are matched across the parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botscope.llm.suffix_array import longest_repeats, suffix_array
from botscope.llm.texts import as_bytes, bound_batches, row_key
from botscope.session import written

ANCHOR_BYTES = 128
BLOCK = 16
SLICE = 1 << 20  # texts are scanned in overlapping slices of so many bytes
CONTEXTS_PER_ARRAY = 1000
U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


class RollingHash:
    """64-bit hashes of any substring of a buffer, from one prefix sum."""

    def __init__(self, size: int):
        base = 0x9E3779B97F4A7C15
        self.up, self.down = (np.full(size, U(b % (1 << 64))) for b in (base, pow(base, -1, 1 << 64)))
        for powers in (self.up, self.down):
            powers[:1] = 1
            np.multiply.accumulate(powers, out=powers)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, U)
        np.cumsum((data.astype(U) + U(1)) * self.up[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((sums[end] - sums[start]) * self.down[start])


def _window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbours."""
    padded = np.full(-(-len(x) // width) * width, ~U(0))
    padded[: len(x)] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(x) - width + 1], ahead[width - 1 : len(x)])


def anchors(rolling: RollingHash, text: bytes, length: int) -> np.ndarray:
    """Rows (anchor hash, context hash, first start, last start, anchor position) that cover every string of a text once.

    A text is scanned in slices as long as ``rolling``, whose size must be a power of two.
    """
    found, size = [], len(rolling.up)
    # A slice holds the strings up to start size - length; the next one begins right after that start.
    for base in range(0, max(0, len(text) - length + 1), size - length + 1):
        data = np.frombuffer(text, np.uint8, min(size, len(text) - base), base)
        if len(data) < length:
            break
        sums = rolling.prefix(data)
        n = len(data) - ANCHOR_BYTES + 1
        grams = _mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * rolling.down[:n])
        # The place in the low bits makes the leftmost of equal grams the smallest.
        least = _window_minima((grams & ~U(size - 1)) | np.arange(n, dtype=U), length - ANCHOR_BYTES + 1)
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        first = np.concatenate(([0], cuts))
        last = np.concatenate((cuts, [len(least)])) - 1
        at = (least[first] & U(size - 1)).astype(np.int64)
        context = rolling.between(sums, first, last + length) ^ _mix((at - first).astype(U))
        found.append(np.stack([grams[at].view(np.int64), context.view(np.int64), first + base, last + base, at + base], 1))
    return np.concatenate(found) if found else np.empty((0, 5), np.int64)


def _spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or touching intervals."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1]))) if len(start) else np.empty(0, np.int64)
    return start[new], reach[np.concatenate((new[1:], [len(start)])) - 1] if len(start) else reach


def repeated_strings(
    rolling: RollingHash,
    sums: np.ndarray,
    contexts: list[bytes],
    group: np.ndarray,
    anchor: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of some contexts occur in another context of the same group.

    ``sums`` are the hash sums of all contexts joined, ``anchor`` is the anchor's position in each context and ``starts`` the number of
    strings that begin in it.  Returns, for every string, its context, its start
    relative to the anchor, its hash, and whether it is repeated.
    """
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    base = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(contexts), np.uint8)

    # Blocks lie at multiples of BLOCK from the anchor; group and place are part of the symbol.
    low, high = -(anchor // BLOCK), (sizes - anchor) // BLOCK
    blocks = high - low
    owner = np.repeat(np.arange(len(contexts)), blocks)
    first_block = np.cumsum(blocks) - blocks
    place = np.arange(len(owner)) - first_block[owner] + low[owner]
    at = base[owner] + anchor[owner] + place * BLOCK
    halves = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, BLOCK)[at]).view(U)
    symbol = _mix(_mix(_mix(halves[:, 0]) + halves[:, 1]) ^ _mix(group[owner].view(U) + place.view(U)))
    symbols = np.unique(symbol, return_inverse=True)[1].tolist()
    run = np.array(longest_repeats(symbols, suffix_array(symbols)))

    context = np.repeat(np.arange(len(contexts)), starts)
    begin = np.arange(len(context)) - (np.cumsum(starts) - starts)[context]
    relative = begin - anchor[context]
    block = -(-relative // BLOCK)
    needed = (relative + length) // BLOCK - block
    possible = run[first_block[context] + block - low[context]] >= needed
    begin += base[context]
    value = rolling.between(sums, begin, begin + length)
    repeated = np.zeros(len(context), bool)
    some = np.flatnonzero(possible)
    key = value[some] ^ _mix(group[context[some]].view(U) + relative[some].view(U))
    _, same, times = np.unique(key, return_inverse=True, return_counts=True)
    repeated[some] = times[same] > 1
    return context, relative, value, repeated


ANCHOR_ROWS = "doc_id long, key long, anchor long, context long, first long, last long, at long, n long"
SPAN_ROWS = (
    "doc_id long, key long, start long, end long, anchor long, part long, zone long, shared long, "
    "strings array<struct<place: long, value: long, alone: boolean>>"
)


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of every text; contexts that repeat within one text are resolved here (rows without anchor)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(SLICE)
        for b in batches:
            rows, owner, counts = [], [], []
            for i, text in enumerate(as_bytes(b.column("text"))):
                own = anchors(rolling, text, length)
                if not len(own):
                    continue
                _, one, same, n = np.unique(own[:, 1], return_index=True, return_inverse=True, return_counts=True)
                if len(one) < len(own):
                    twice = own[n[same] > 1]
                    start, end = _spans(twice[:, 2], twice[:, 3] + length)
                    rows.append(np.stack([start * 0, start * 0, start, end - length, start * 0], 1))
                    counts.append(start * 0)
                    owner.append(np.full(len(start), i))
                rows.append(own[one])
                counts.append(n)
                owner.append(np.full(len(one), i))
            if not rows:
                continue
            rows, counts, owner = np.concatenate(rows), np.concatenate(counts), np.concatenate(owner)
            ids = [b.column(c).take(pa.array(owner)) for c in ("doc_id", "key")]
            resolved = counts == 0
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(rows[:, 0], mask=resolved), *(pa.array(rows[:, c]) for c in (1, 2, 3, 4)), pa.array(counts)],
                ["doc_id", "key", "anchor", "context", "first", "last", "at", "n"],
            )

    return docs.select("doc_id", "key", "text").mapInArrow(found, ANCHOR_ROWS)


def _compare_contexts(edges: DataFrame, length: int) -> DataFrame:
    """Repeated strings among contexts with equal anchors, by one suffix array for many groups at a time.

    Rows with a ``zone`` hold strings that must still be matched across the parts of a
    split group; strings that are not alone in their part only bear witness.
    """

    def compare(held: list[tuple]) -> pa.RecordBatch:
        doc_id, key, anchor, part, parts, first, last, at, text = (list(x) for x in zip(*held, strict=True))
        first, last, at = np.array(first), np.array(last), np.array(at)
        group = np.array(anchor) ^ _mix(np.array(part).astype(U)).view(np.int64)
        sizes = np.fromiter(map(len, text), np.int64, len(text))
        rolling = rolling_of(int(sizes.sum()))
        sums = rolling.prefix(np.frombuffer(b"".join(text), np.uint8))
        context, relative, value, repeated = repeated_strings(rolling, sums, text, group, at - first, last - first + 1, length)
        begin = at[context] + relative
        split = np.array(parts)[context] > 1
        # Strings of a run that are settled alike become one row.
        done = np.flatnonzero(repeated)
        new = np.concatenate(([True], (np.diff(done) != 1) | (np.diff(context[done]) != 0)))[: len(done)]
        heads = np.flatnonzero(new)
        tails = np.concatenate((heads[1:], [len(done)]))[: len(heads)] - 1
        one, two = done[heads], done[tails]
        _, witness = np.unique(value ^ _mix(group[context].view(U) + relative.view(U)), return_index=True)
        open_ = np.sort(witness[split[witness]])
        # Open strings travel by zones of BLOCK starts, with a hash of the text that all strings of a zone have in common.
        zone = relative[open_] // BLOCK
        firsts = np.flatnonzero(np.concatenate(([True], (np.diff(zone) != 0) | (np.diff(context[open_]) != 0)))[: len(open_)])
        origin = open_[firsts]
        left = (np.cumsum(sizes) - sizes + at - first)[context[origin]] + zone[firsts] * BLOCK
        shared = rolling.between(sums, left + BLOCK - 1, left + length)
        strings = pa.StructArray.from_arrays(
            [pa.array(relative[open_]), pa.array(value[open_].view(np.int64)), pa.array(~repeated[open_])], ["place", "value", "alone"]
        )
        rows = np.concatenate((context[one], context[origin]))
        settled = np.arange(len(rows)) < len(one)
        offsets = np.concatenate((np.zeros(len(one), np.int32), firsts, [len(open_)])).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(doc_id, pa.int64()).take(pa.array(rows)),
                pa.array(key, pa.int64()).take(pa.array(rows)),
                # A span, or the anchor's position for open strings.
                pa.array(np.concatenate((begin[one], at[context[origin]]))),
                pa.array(np.concatenate((begin[two] + length, at[context[origin]]))),
                pa.array(np.array(anchor)[rows]),
                pa.array(np.array(part)[rows]),
                pa.array(np.concatenate((one * 0, zone[firsts])), mask=settled),
                pa.array(np.concatenate((one * 0, shared.view(np.int64)))),
                pa.ListArray.from_arrays(pa.array(offsets), strings),
            ],
            ["doc_id", "key", "start", "end", "anchor", "part", "zone", "shared", "strings"],
        )

    powers: list[RollingHash] = []

    def rolling_of(size: int) -> RollingHash:
        if not powers or len(powers[0].up) < size:
            powers[:] = [RollingHash(max(SLICE, size))]
        return powers[0]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if len(held) >= CONTEXTS_PER_ARRAY and row[2:4] != held[-1][2:4]:
                    yield compare(held)
                    held = []
                held.append(row)
        if held:
            yield compare(held)

    return edges.mapInArrow(compared, SPAN_ROWS)


def _match_parts(zones: DataFrame, length: int) -> DataFrame:
    """Spans of strings that stand alone in their part of a split group but occur in another part.

    Only zones whose common text occurs in two parts are opened.
    """
    two_parts = F.min("part") != F.max("part")
    met = ["anchor", "zone", "shared"]
    opened = (
        zones.join(zones.groupBy(*met).agg(two_parts.alias("met")).where("met").drop("met"), met)
        .select("doc_id", "key", "start", "anchor", "part", F.explode("strings").alias("string"))
        .select("doc_id", "key", "start", "anchor", "part", "string.*")
    )
    same = ["anchor", "place", "value"]
    found = opened.where("alone").join(opened.groupBy(*same).agg(two_parts.alias("met")).where("met").drop("met"), same)
    begin = F.col("start") + F.col("place")
    return found.select("doc_id", "key", begin.alias("start"), (begin + length).alias("end"))


def repeated_spans(keyed: DataFrame, length: int) -> DataFrame:
    """(doc_id, key, start, end): spans that together cover every repeated string of ``length`` bytes."""
    found = written(_anchor_rows(keyed, length), "anchors")
    # Passages that very many texts share make hot anchors. Counts are stored before they are joined,
    # as adaptive execution splits a hot key only where both sides come straight from a shuffle.
    shared = written(
        found.where("anchor IS NOT NULL")
        .groupBy("anchor")
        .agg(F.sum("n").alias("total"), (F.min("context") != F.max("context")).alias("mixed"))
        .where("total > 1")
        .select("anchor", "mixed"),
        "anchor-counts",
    )
    hot = written(found.join(shared, "anchor"), "shared-anchors")
    # The copies of a context are equal, so any one of them can stand for all.
    one = [F.first(c).alias(c) for c in ("doc_id", "key", "first", "last", "at")]
    contexts = written(hot.groupBy("anchor", "context", "mixed").agg(F.sum("n").alias("copies"), *one), "contexts")
    whole = hot.join(contexts.where("copies > 1").select("anchor", "context"), ["anchor", "context"])

    # One copy of every context that differs from another with the same anchor.
    parts = F.ceil(F.count(F.lit(1)) / (CONTEXTS_PER_ARRAY // 2)).alias("parts")
    mixed = contexts.where("mixed")
    wanted = mixed.join(written(mixed.groupBy("anchor").agg(parts), "context-parts"), "anchor").select(
        "anchor", F.pmod("context", "parts").alias("part"), "parts", "doc_id", "key", "first", "last", "at"
    )
    at = {c: wanted[c] for c in ("anchor", "part", "parts", "first", "last", "at")}
    cut = F.substring(keyed["text"].cast("binary"), (at["first"] + 1).cast("int"), (at["last"] - at["first"] + length).cast("int"))
    edges = (
        keyed.join(wanted, keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["key"] == wanted["key"]))
        .select(keyed["doc_id"], keyed["key"], *at.values(), cut.alias("cut"))
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
    )
    spans = written(_compare_contexts(edges, length), "repeated-spans")
    settled = spans.where("zone IS NULL").select("doc_id", "key", "start", "end")
    across = _match_parts(spans.where("zone IS NOT NULL"), length)
    known = found.where("anchor IS NULL").unionByName(whole.select(found.columns))
    return known.select("doc_id", "key", F.col("first").alias("start"), (F.col("last") + length).alias("end")).unionByName(
        settled
    ).unionByName(across)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut out of every text each byte covered by a string of ``length`` bytes that also starts elsewhere.

    "Elsewhere" includes the same text, overlaps count, and strings are judged on the
    input, so every copy of a repeated passage goes.  Matches never cross texts.
    Returns (doc_id, n_bytes, n_removed, n_spans, kept), one row per input row, with
    ``kept`` in binary.  Null texts count as empty, repeated rows are copies of each
    other, and other columns of ``docs`` are ignored.
    """
    return _cut_repeats(docs, length)


def keep_unrepeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with all columns, ``text`` cut as by :func:`remove_repeats` and ``n_chars`` following it.

    Characters that were cut in part go as a whole; a text that was repeated throughout stays as an empty one.
    """
    cut = _cut_repeats(docs, length, whole_rows=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def _cut_repeats(docs: DataFrame, length: int, whole_rows: bool = False) -> DataFrame:
    """The result of :func:`remove_repeats`; for ``whole_rows``, ``kept`` is a string and a struct ``row`` has the other columns."""
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES} bytes")
    bound_batches(docs.sparkSession)
    also = [F.struct(*(c for c in docs.columns if c != "text")).alias("row")] * whole_rows
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *also).withColumn("key", row_key())
    spans = (
        repeated_spans(keyed, length)
        .groupBy("doc_id", "key")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    )
    same = keyed["doc_id"].eqNullSafe(spans["doc_id"]) & (keyed["key"] == spans["key"])
    joined = keyed.join(spans, same, "left").select(keyed["doc_id"], keyed["text"], "starts", "ends", *(["row"] * whole_rows))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, starts, ends in zip(as_bytes(b.column("text")), b.column("starts"), b.column("ends"), strict=True):
                kept, removed, at = [], 0, 0
                start, end = _spans(*(np.array(x.as_py() or [], np.int64) for x in (starts, ends)))
                for i, j in zip(start.tolist(), end.tolist(), strict=True):
                    kept.append(text[at:i])
                    removed, at = removed + j - i, j
                rest = b"".join([*kept, text[at:]])
                rows.append((len(text), removed, len(start), rest.decode(errors="ignore") if whole_rows else rest))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.string() if whole_rows else pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), *b.columns[4:]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "row"][: 5 + whole_rows],
            )

    fields = T.StructType([T.StructField(c, T.LongType()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")])
    fields = fields.add("kept", T.StringType() if whole_rows else T.BinaryType())
    if whole_rows:
        fields = fields.add(joined.schema["row"])
    return joined.mapInArrow(cut, fields)

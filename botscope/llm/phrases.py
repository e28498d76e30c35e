"""Phrases of two or three words that occur together far more often than their parts would by chance.

Every language is counted apart, in two passes:

1. Tasks count the phrases of a stretch of text exactly and store the counts, packed.
   Phrases are dealt to hash partitions, where the counts of all stretches are merged
   into a Misra-Gries summary.  It has more counters than the partition's occurrences
   divided by the least count asked for, so every phrase that frequent keeps a counter.
2. The phrases that kept one are counted exactly, from the stored counts.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botscope.llm.texts import as_bytes, bound_batches
from botscope.operators.topics import top_n_per_group
from botscope.session import written

MAX_WORDS = 3
WORD_BITS = 21  # three word numbers fit one 64-bit code
STRETCH_WORDS = 700_000  # bounds the memory of a task; with a piece more, words still fit their numbers
PIECE_BYTES = 1 << 20  # a text is read in pieces of about this size, each of fewer than 2 ** 19 words
OCCURRENCES_PER_PARTITION = 16_000_000

# Lower case, with tabs as spaces and everything that ends a run of words as a line break.
READ_AS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
BREAK = b"."  # stands for a break among the words, as no word holds it


def pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, equal bytes of all numbers together."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_ascending(numbers: np.ndarray) -> bytes:
    return pack(np.diff(numbers, prepend=numbers.dtype.type(0)))


def unpack_ascending(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpack(data, kind), dtype=kind)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text with BREAK before every run of words, a piece at a time."""
    text = BREAK + b" " + text.translate(READ_AS).replace(b"\n", b" . ")
    at = 0
    while at < len(text):
        space = text.find(b" ", at + PIECE_BYTES)
        end = space if space >= 0 else len(text)
        yield text[at:end].split()
        at = end


class Stretch:
    """The running words of one language."""

    def __init__(self, before: Iterable[bytes] = ()):
        """``before`` are the last words of the stretch before this one, which has counted them."""
        self.numbers = _Numbers({BREAK: 0})
        self.read = [np.array([self.numbers[w] for w in before], np.int64)]
        self.before = self.size = len(self.read[0])

    def add(self, words: list[bytes]) -> None:
        self.read.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def following(self) -> Stretch:
        """An empty stretch for the words that come next."""
        names = list(self.numbers)
        return Stretch(names[i] for i in np.concatenate(self.read[-2:])[1 - MAX_WORDS :])

    def count(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Codes of all words and phrases in ascending order, their counts, and the number of words."""
        read, found = np.concatenate(self.read), []
        for n in range(1, MAX_WORDS + 1):
            first = max(0, self.before - n + 1)  # phrases that end in the part not counted before
            code, whole = np.zeros(max(0, len(read) - first - n + 1), np.int64), True
            for i in range(n):
                word = read[first + i : first + i + len(code)]
                code, whole = code << WORD_BITS | word, whole & (word > 0)
            found.append(code[whole])
        return *np.unique(np.concatenate(found), return_counts=True), len(found[0])


class MisraGries:
    """Counts of the most frequent keys, each too low by less than total / capacity; summaries can be merged."""

    def __init__(self, capacity: int):
        self.capacity, self.waiting = capacity, 0
        self.missed = 0  # no count is lower than the true one by more
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > 2 * self.capacity + 100_000:
            self.counters()

    def counters(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys in ascending order with their counts, at most ``capacity`` of them."""
        keys, counts = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[starts], np.add.reduceat(counts[order], starts)
        if len(keys) > self.capacity:
            cut = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.missed += cut
            counts = counts - cut
            keys, counts = keys[counts > 0], counts[counts > 0]
        self.parts, self.waiting = [(keys, counts)], 0
        return keys, counts


def count_stretches(docs: DataFrame) -> DataFrame:
    """(stretch, lang, n_words, n_phrases, words, codes, counts): exact counts of every stretch of text, packed."""

    def row(lang: str, held: Stretch) -> pa.RecordBatch:
        codes, counts, n = held.count()
        words = b"\n".join(held.numbers)
        values = uuid.uuid4().hex, lang, n, int(counts.sum()), zstandard.compress(words), pack_ascending(codes), pack(counts)
        return pa.RecordBatch.from_pylist([dict(zip(names, values, strict=True))], schema)

    names = ["stretch", "lang", "n_words", "n_phrases", "words", "codes", "counts"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ones = defaultdict(Stretch)
        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), as_bytes(b.column("text")), strict=True):
                for words in pieces(text):
                    open_ones[lang].add(words)
                    if open_ones[lang].size >= STRETCH_WORDS:
                        yield row(lang, open_ones[lang])
                        open_ones[lang] = open_ones[lang].following()
            if sum(s.size for s in open_ones.values()) > 2 * STRETCH_WORDS:  # many languages
                yield from (row(lang, s) for lang, s in open_ones.items())
                open_ones.clear()
        yield from (row(lang, s) for lang, s in open_ones.items())

    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    columns = "stretch string, lang string, n_words long, n_phrases long, words binary, codes binary, counts binary"
    return texts.mapInArrow(read, columns)


def _places(lang: str, words: list[bytes], codes: np.ndarray, partitions: int) -> np.ndarray:
    """Hash partition (high half) and 32-bit key (low half) of every coded phrase, the same in all stretches."""
    hashes = np.array([0, *(xxhash.xxh3_64_intdigest(w) for w in words[1:])], np.uint64)
    mixed = np.full(len(codes), xxhash.xxh3_64_intdigest(lang), np.uint64)
    for i in reversed(range(MAX_WORDS)):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[codes >> i * WORD_BITS & (1 << WORD_BITS) - 1]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    return mixed % np.uint64(partitions) << np.uint64(32) | mixed >> np.uint64(32)


def frequent_phrases(stretches: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, times) for every word and phrase that occurs ``least`` times or more, with exact counts."""
    total = stretches.agg(F.sum("n_phrases")).first()[0] or 0
    partitions = max(64, total // OCCURRENCES_PER_PARTITION)

    def opened(b: pa.RecordBatch) -> Iterator[tuple]:
        for r in b.to_pylist():
            words, codes = zstandard.decompress(r["words"]).split(b"\n"), unpack_ascending(r["codes"], np.int64)
            yield r, words, codes, unpack(r["counts"], np.int64), _places(r["lang"], words, codes, partitions)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every partition that a stretch touches, its number of occurrences, and its keys with their counts."""
        for b in batches:
            for r, _, _, counts, places in opened(b):
                order = np.argsort(places)
                places, counts = places[order], counts[order]
                home = (places >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(home, prepend=-1, append=-1))
                rows = []
                for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    blank = {"part": int(home[i]), "stretch": r["stretch"], "occurrences": None, "keys": None, "counts": None}
                    rows.append(blank | {"occurrences": int(counts[i:j].sum())})
                    rows.append(blank | {"keys": pack_ascending(places[i:j].astype(np.uint32)), "counts": pack(counts[i:j])})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, dealt)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tell every stretch which of its keys are frequent."""
        rows = (r for b in batches for r in b.to_pylist())
        for part, group in groupby(rows, lambda r: r["part"]):
            occurrences, summary, held = 0, None, []
            for r in group:
                if r["keys"] is None:  # these rows come first
                    occurrences += r["occurrences"]
                    continue
                summary = summary or MisraGries(occurrences // least + 1)
                summary.merge(unpack_ascending(r["keys"], np.uint32), unpack(r["counts"], np.int64))
                held.append((r["stretch"], r["keys"]))
            frequent, counters = summary.counters()
            frequent = frequent[counters + summary.missed >= least]
            for stretch, keys in held if len(frequent) else ():
                found = unpack_ascending(keys, np.uint32)
                found = found[frequent[np.searchsorted(frequent[:-1], found)] == found]
                if len(found):
                    places = found.astype(np.uint64) | np.uint64(part << 32)
                    yield pa.RecordBatch.from_pylist([{"stretch": stretch, "found": pack_ascending(places)}], told)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r, words, codes, counts, places in opened(b):
                wanted = np.isin(places, np.concatenate([unpack_ascending(f, np.uint64) for f in r["found"]]))
                codes, names = codes[wanted], pa.array(words, pa.string())
                numbers = [codes >> i * WORD_BITS & (1 << WORD_BITS) - 1 for i in reversed(range(MAX_WORDS))]
                parts = [names.take(pa.array(n, mask=n == 0)) for n in numbers]
                phrases = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
                langs = pa.array([r["lang"]] * len(codes), pa.string())
                yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts[wanted])], ["lang", "phrase", "times"])

    dealt = pa.schema({"part": pa.int64(), "stretch": pa.string(), "occurrences": pa.int64(), "keys": pa.binary(), "counts": pa.binary()})
    told = pa.schema({"stretch": pa.string(), "found": pa.binary()})
    summaries = stretches.mapInArrow(deal, "part long, stretch string, occurrences long, keys binary, counts binary")
    by_part = summaries.repartition(partitions, "part").sortWithinPartitions("part", F.col("keys").isNotNull())
    found = by_part.mapInArrow(merge, "stretch string, found binary").groupBy("stretch").agg(F.collect_list("found").alias("found"))
    counted = stretches.join(found, "stretch").mapInArrow(count, "lang string, phrase string, times long")
    return counted.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least)


def collocations(docs: DataFrame, least: int = 10, limit: int = 2000, covered_percent: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``limit`` best phrases of every language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, and ``n`` all words
    of the language; the score is a * a / (l * r) in millionths.  A phrase of two words is left
    out if a longer one that holds it is at least ``covered_percent`` as frequent.

    A null text is empty and a null language is ``und``; repeated rows count each time, an empty
    table gives no rows, and columns other than ``text`` and ``lang`` are ignored.
    """
    stretches = written(count_stretches(docs), "phrase-counts")
    counts = written(frequent_phrases(stretches, least), "frequent-phrases")
    phrases = counts.where(F.instr("phrase", " ") > 0).withColumnRenamed("times", "a")
    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    start, end = F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -1)
    is_long = F.instr(rest, " ") > 0

    one = F.struct(F.lit(1).alias("k"), F.substring_index("phrase", " ", 1).alias("left"), rest.alias("right"))
    two = F.struct(F.lit(2).alias("k"), start.alias("left"), end.alias("right"))
    cuts = phrases.select("*", F.explode(F.when(is_long, F.array(one, two)).otherwise(F.array(one))).alias("cut"))
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name))
        cuts = cuts.withColumn(side, F.col(f"cut.{side}")).join(part, ["lang", side])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumns({f"exact_{c}": x for c, x in exact.items()})
    score = F.expr("(exact_a * exact_a * 1000000BD) div (exact_l * exact_r)")
    weakest = F.min(F.struct(score.alias("score"), F.col("cut.k").alias("k"), "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    covers = phrases.where(is_long).select("lang", F.explode(F.array(start, rest)).alias("phrase"), "a")
    covers = covers.groupBy("lang", "phrase").agg(F.max("a").alias("cover"))
    free = F.col("cover").isNull() | (F.col("cover") * 100 < F.col("a") * covered_percent)
    kept = scored.join(covers, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "weakest.*")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    best = top_n_per_group(kept, ["lang"], order, limit, salt_col="phrase", rank_col="rank")
    sizes = stretches.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

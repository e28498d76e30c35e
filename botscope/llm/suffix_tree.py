"""Language-model scores from a probabilistic suffix tree over words.

All training texts are counted.  Up to DEPTH words become a context of the tree when
they occur MIN_CONTEXT times and what follows them diverges from what follows their own
suffix.  A token is scored in the longest context that ends before it.  Continuations
that a context does not list fall back on the shorter context, down to the word
frequencies, so every distribution sums to one.

Each context changes the chance of a token by a factor that depends only on the run of
words from the context to the token.  So the tree is one table of log factors by run, which
grows with the texts, and a text's score is a sum over its runs.  The most frequent
runs and words are broadcast; all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botscope.llm import share
from botscope.llm.texts import as_bytes, bound_batches, id_and_text, row_key
from botscope.session import freed_shuffles, written
from botscope.sources.files import passing_tables

END = b""  # closes every text; no word is empty
LISTED_SHARE = 1e-6  # words with this share are listed in the broadcast model
DEPTH = 3  # words in the longest contexts
PRIOR = 10.0  # tokens that the shorter context counts for in a longer one
MIN_CONTEXT = 10  # a context seen less often than this would weigh less than its prior
MIN_LISTED = 2  # how often a context must have been continued by a word to list it
MIN_DIVERGENCE = 0.01  # nats by which a context must differ from its suffix
BROADCAST_RUNS = 1_000_000  # runs that every worker holds; does not change the scores
MAX_FILTER_WORDS = 22  # log2 of the 64-bit words of the largest RunFilter; does not change the scores
BIT_PLACES = (0, 6, 12)  # where a hash holds the places of its bits in a RunFilter
HASH_SEED = 42  # of Spark's xxhash64
CHUNK_TOKENS = 200_000
COUNTED_TOKENS = 1_000_000  # training tokens for each slice of runs that a task counts; does not change the scores
LOOKED_UP_TOKENS = 5_000_000  # training tokens for each slice of the tree that a task looks up; does not change the scores
SUMS = {"owner": "long", "doc_id": "long", "copies": "long", "n_tokens": "long", "n_known": "long", "base_score": "double", "gain": "double"}
# What travels to a slice: a text with its sums, runs to find with the texts that own them, or runs of the tree with what they add.
PARTS = {"slice": "long"} | SUMS | {"owners": "array<long>", "runs": "array<long>", "more": "array<double>", "gains": "array<double>"}


def _tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, one end per text included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen: Counter[bytes] = Counter()
            for text in as_bytes(b.column("text")):
                seen.update(text.lower().split())
            seen[END] += b.num_rows
            yield pa.RecordBatch.from_arrays([pa.array([*seen], pa.binary()), pa.array([*seen.values()], pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Symbols:
    """Numbers of the listed words, most frequent first; -1 for all others."""

    def __init__(self, words: list[bytes]):
        self.number = {w: i for i, w in enumerate(words)}

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.number.get, tokens, repeat(-1)), np.int64, len(tokens))


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes], list[int]]]:
    """Consecutive texts as (number of the first, tokens, tokens per text), in chunks of bounded size."""
    first, tokens, sizes = 0, [], []
    for i, text in enumerate(texts):
        own = _tokens(text)
        tokens += own
        sizes.append(len(own))
        if len(tokens) >= CHUNK_TOKENS:
            yield first, tokens, sizes
            first, tokens, sizes = i + 1, [], []
    if sizes:
        yield first, tokens, sizes


class RunFilter:
    """Tells which hashes may be in a table; about one in a hundred others passes too, so the table itself must decide.

    A Bloom filter with about 16 bits for every run.  All three bits of a run lie in one
    64-bit word.  At MAX_FILTER_WORDS it stops growing, and more runs pass.
    """

    def __init__(self, runs: DataFrame):
        self.shift = 64 - min(MAX_FILTER_WORDS, max(10, (runs.count() // 4).bit_length()))
        places = " | ".join(f"shiftleft(1L, cast(shiftright(run, {s}) & 63 AS int))" for s in BIT_PLACES)
        bits = runs.select(F.shiftrightunsigned("run", self.shift).alias("slot"), F.expr(places).alias("bit"))
        found = bits.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.bits = np.zeros(1 << (64 - self.shift), np.uint64)
        self.bits[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def may_have(self, run: np.ndarray) -> np.ndarray:
        one = np.uint64(1)
        wanted = np.zeros(len(run), np.uint64)
        for s in BIT_PLACES:
            wanted |= one << (run >> np.uint64(s) & np.uint64(63))
        return self.bits[run >> np.uint64(self.shift)] & wanted == wanted


class RunGains:
    """The gains of some runs, one or several for each, found by the first bits of a run's hash."""

    def __init__(self, runs: np.ndarray, gains: np.ndarray):
        order = np.argsort(runs)
        self.runs = np.append(runs[order], np.uint64(2**64 - 1))  # so that every search ends
        self.gains = np.concatenate((gains[order], np.zeros((1, *gains.shape[1:]))))
        bits = len(self.runs).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.runs, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each run is held, and the gains of those that are."""
        at = self.first[run >> self.shift]
        before = np.flatnonzero(self.runs[at] < run)
        while len(before):
            at[before] += 1
            before = before[self.runs[at[before]] < run[before]]
        held = self.runs[at] == run
        return held, self.gains[at[held]]


def _equal_together(run: np.ndarray) -> np.ndarray:
    """An order in which equal hashes meet, but for rare ones whose first bits others share."""
    place = np.uint64((1 << len(run).bit_length()) - 1)
    order = run & ~place
    order |= np.arange(len(run), dtype=np.uint64)
    order.sort()
    order &= place
    return order.view(np.int64)


def _starts(x: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.flatnonzero(np.concatenate((np.ones(len(x[:1]), bool), x[1:] != x[:-1])))


def _slices(tokens: int, each: int, least: int = 1) -> int:
    """Into how many slices hashes are dealt by their first bits, as a power of two."""
    return 1 << (max(tokens // each, least) - 1).bit_length()


def _slice_of(run: np.ndarray, slices: int) -> np.ndarray:
    return (run >> np.uint64(32)).astype(np.int64) * slices >> 32


def _lists(slices: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """One row for each slice, with its part of every column as a list; ``slices`` is in ascending order.

    A row for every single run would take several times the room and time on its way between tasks.
    """
    first = _starts(slices)
    ends = pa.array(np.append(first, len(slices)), pa.int32())
    signed = {c: x.view(np.int64) if x.dtype == np.uint64 else x for c, x in columns.items()}
    return {"slice": pa.array(slices[first])} | {c: pa.ListArray.from_arrays(ends, pa.array(x)) for c, x in signed.items()}


def _flat(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy()


def _word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens, repeat(HASH_SEED)), np.uint64, len(tokens))


def _longer(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of runs that continue ``context`` by ``word``."""
    x = context * np.uint64(0x9E3779B97F4A7C15) + word
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _places(sizes: list[int]) -> np.ndarray:
    """The place of every token in its text."""
    size = np.array(sizes)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)


def count_runs(texts: DataFrame, size: int, contexts: RunFilter, listed: RunFilter, slices: int) -> DataFrame:
    """(run, context, shorter, n) of runs of ``size`` words: hashes of the run, of all but its last and of all but its first word.

    A run cannot be more frequent than its parts, so only runs of parts that pass the filters are counted.
    """
    shared = share(texts.sparkSession, (contexts, listed))
    names = ["run", "context", "shorter", "n"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, listed = shared.value
        for b in batches:
            found = [[np.empty(0, np.uint64)] for _ in range(3)]
            for _, tokens, sizes in _chunks(as_bytes(b.column("text"))):
                word = part = _word_hashes(tokens)
                for _ in range(size - 2):
                    part = np.concatenate((part[:1], _longer(part[:-1], word[1:])))
                context, shorter = part[:-1], part[1:]
                at = np.flatnonzero(_places(sizes)[1:] >= size - 1)
                at = at[contexts.may_have(context[at])]
                at = at[listed.may_have(shorter[at])]
                for column, x in zip(found, (_longer(context[at], word[1:][at]), context[at], shorter[at]), strict=True):
                    column.append(x)
            # A batch may hold millions of runs: one column at a time is held twice, and results leave in pieces.
            runs = []
            while found:
                runs.append(np.concatenate(found.pop(0)))
            order = _equal_together(runs[0])
            first = np.append(_starts(runs[0][order]), len(order))
            for i in range(0, len(first) - 1, CHUNK_TOKENS):
                some = first[i : i + CHUNK_TOKENS + 1]
                run, context, shorter = (x[order[some[:-1]]] for x in runs)
                rows = _lists(_slice_of(run, slices), {"run": run, "context": context, "shorter": shorter, "n": np.diff(some)})
                yield pa.RecordBatch.from_pydict(rows)

    def summed(rows: pa.Table) -> pa.Table:
        run, context, shorter, n = (_flat(rows, c) for c in names)
        order = np.argsort(run)
        first = _starts(run[order])
        n = np.add.reduceat(n[order], first)
        one, n = order[first[n >= MIN_LISTED]], n[n >= MIN_LISTED]
        return pa.table([run[one], context[one], shorter[one], n], names)

    rows = texts.select("text").mapInArrow(counted, "slice long, " + ", ".join(f"{c} array<long>" for c in names))
    return rows.groupBy("slice").applyInArrow(summed, ", ".join(f"{c} long" for c in names))


def grow_tree(texts: DataFrame, counts: DataFrame, tokens: int, unit: float) -> DataFrame:
    """(run, n, gain): what every run of words adds to the log10 chance of a text that contains it.

    A run adds the factor of its last word in the context before it, and, as a context
    itself, the weight that it leaves to the shorter context.
    """
    with passing_tables(texts.sparkSession) as passing:
        chance = F.log10(F.col("n") + 0.5) - F.lit(unit)
        level = counts.where(F.col("n") >= MIN_LISTED).select(F.xxhash64("word").alias("run"), "n", chance.alias("chance"))
        level, gains = passing(level, "words"), []
        for size in range(2, DEPTH + 2):
            frequent = level.where(F.col("n") >= MIN_CONTEXT)
            runs = count_runs(texts, size, RunFilter(frequent), RunFilter(level), _slices(tokens, COUNTED_TOKENS))
            before = level.select(F.col("run").alias("shorter"), F.col("chance").alias("before"))
            runs = passing(runs.join(before, "shorter").drop("shorter"), "runs")
            n, p = F.col("n"), F.pow(F.lit(10.0), "before")
            sums = runs.groupBy("context").agg(
                F.sum("n").alias("seen"), F.sum(p).alias("covered"), F.sum(n * (F.log(n) - F.log(p))).alias("surprise")
            )
            total, seen = F.col("total"), F.col("seen")
            rest, rest_before = (F.greatest(F.lit(1e-12), 1 - x) for x in (seen / total, F.col("covered")))
            divergence = (F.col("surprise") - seen * F.log(total)) / total + rest * F.log(rest / rest_before)
            contexts = passing(
                sums.join(frequent.select(F.col("run").alias("context"), F.col("n").alias("total")), "context").select(
                    "context", "total", (total - seen + PRIOR).alias("back"), (divergence >= MIN_DIVERGENCE).alias("kept")
                ),
                "contexts",
            )
            unlisted = F.log10(F.col("back") / (total + PRIOR))
            chance = F.when(F.col("kept"), F.log10((n + F.col("back") * p) / (total + PRIOR))).otherwise(F.col("before"))
            gain = F.when(F.col("kept"), chance - F.col("before") - unlisted).otherwise(0.0)
            level = passing(runs.join(contexts, "context").select("run", "n", chance.alias("chance"), gain.alias("gain")), "level")
            gains.append(level.select("run", "n", "gain"))
            gains.append(contexts.where("kept").select(F.col("context").alias("run"), F.col("total").alias("n"), unlisted.alias("gain")))
        tree = reduce(DataFrame.unionByName, gains).where("gain != 0")
        return written(tree.groupBy("run").agg(F.max("n").alias("n"), F.sum("gain").alias("gain")), "suffix-tree")


def _most_frequent(tree: DataFrame) -> tuple[int, RunGains]:
    """(n, gains): at most BROADCAST_RUNS runs, all that occur ``n`` times or more."""
    times = tree.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    fitting = times["n"].to_numpy()[np.cumsum(times["count"].to_numpy()) <= BROADCAST_RUNS]
    least = int(fitting[-1]) if len(fitting) else np.iinfo(np.int64).max
    top = tree.where(F.col("n") >= least).select("run", "gain").toArrow()
    return least, RunGains(top["run"].to_numpy().view(np.uint64), top["gain"].to_numpy())


def _columns(kinds: dict[str, str]) -> str:
    return ", ".join(map(" ".join, kinds.items()))


def _record(kinds: dict[str, str], columns: dict) -> pa.RecordBatch:
    """A batch of all columns of ``kinds``; those that are not given are null."""
    types = {"long": pa.int64(), "double": pa.float64(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_pydict({c: columns[c] if c in columns else pa.nulls(rows, types[kind]) for c, kind in kinds.items()})


def look_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts among ``parts``, and what their runs add to their sums.

    Parts are in order of slices, those with a slice of the tree before those with the runs to find in it.  Only
    that slice is held; the runs pass by batch, as any number of texts may share them.
    """
    now, tree, gains = None, [], None
    for b in parts:
        slices, to_find = b.column("slice").to_numpy(), b.column("gains").is_null().to_numpy(zero_copy_only=False)
        first = _starts(2 * slices + to_find)
        for i, end in zip(first, np.append(first[1:], b.num_rows), strict=True):
            rows = b.slice(i, end - i)
            if slices[i] != now:
                now, tree, gains = slices[i], [], None
            if not to_find[i]:
                tree.append(np.stack([_flat(rows, c).view(np.int64) for c in ("runs", "more", "gains")]))
                continue
            if gains is None:
                gains, tree = _summed_gains(tree), []
            yield rows.filter(rows.column("owner").is_valid()).select([*SUMS])
            held, found = gains.find(_flat(rows, "runs").view(np.uint64))
            owner = _flat(rows, "owners")[held]
            one = _starts(owner)
            n_known, more, gain = (np.add.reduceat(x, one) for x in ((found[:, 0] > 0).astype(np.int64), *found.T))
            yield _record(SUMS, {"owner": owner[one], "n_known": n_known, "base_score": more, "gain": gain})


def _summed_gains(tree: list[np.ndarray]) -> RunGains:
    """Gains of the (run, more, gain) columns of a slice.  A rare word may also be a context: both its rows are summed."""
    run, *gains = np.concatenate([np.empty((3, 0), np.int64), *tree], axis=1)
    order = np.argsort(run)
    first = _starts(run[order])
    gains = np.stack([x.view(np.float64)[order] for x in gains], axis=1)
    return RunGains(run[order[first]].view(np.uint64), np.add.reduceat(gains, first))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text with a tree learned from all texts of ``training``.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score): tokens with the
    end, those that occur in training, training tokens, and log10 chances of the text by
    word frequencies alone and by the tree.  Words end at ASCII white space; A-Z count as
    lower case.  A null text has only its end.  One row per input row; other columns are
    ignored.  Without training texts, every token has the same chance.
    """
    with freed_shuffles(docs.sparkSession):
        return _scored(docs, training)


def _scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    bound_batches(docs.sparkSession)
    texts = id_and_text(training)
    counts = written(count_words(texts), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    unit = float(np.log10(tokens + 0.5 * (distinct + 1)))
    listed = counts.where(F.col("n") >= LISTED_SHARE * tokens).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    # The last share is that of words which are not listed: what they have if they do not occur at all.
    words, log_share = listed["word"].to_pylist(), np.log10(np.append(listed["n"].to_numpy(), 0) + 0.5) - unit
    tree = grow_tree(texts, counts, tokens, unit)
    least, top = _most_frequent(tree)
    others = tree.where(F.col("n") < least)
    rare = counts.where(F.col("n") < LISTED_SHARE * tokens).select(
        F.xxhash64("word").alias("runs"), F.log10(2 * F.col("n") + 1).alias("more"), F.lit(0.0).alias("gains")
    )
    shared = share(docs.sparkSession, (words, log_share, top, RunFilter(others)))
    slices = _slices(tokens, LOOKED_UP_TOKENS, 4 * docs.sparkSession.sparkContext.defaultParallelism)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every text with its sums over what all workers hold, and the runs that are left to look up, by slice."""
        words, log_share, top, joined = shared.value
        known = Symbols(words)
        for b in batches:
            for first, tokens_, sizes in _chunks(as_bytes(b.column("text"))):
                s = known.of(tokens_)
                size = np.array(sizes)
                start = np.cumsum(size) - size
                hashes, place = _word_hashes(tokens_), _places(sizes)
                gain, run, far, far_at = np.zeros(len(s)), hashes, [], []
                for longer in range(DEPTH + 1):
                    if longer:
                        run = np.concatenate((run[:1], _longer(run[:-1], hashes[1:])))
                    inside = np.flatnonzero(place >= longer)
                    found, gains = top.find(run[inside])
                    gain[inside[found]] += gains
                    wanted = joined.may_have(run[inside]) & ~found
                    if not longer:
                        wanted |= s < 0  # a rare word's own frequency is looked up too
                    far.append(run[inside[wanted]])
                    far_at.append(inside[wanted])
                ids, owner = b.column("doc_id").slice(first, len(size)), b.column("owner").to_numpy()[first : first + len(size)]
                n_known, base, gain = (np.add.reduceat(x, start) for x in ((s >= 0).astype(np.int64), log_share[s], gain))
                own = (_slice_of(owner.view(np.uint64), slices), owner, ids, np.ones_like(size), size, n_known, base, gain)
                yield _record(PARTS, dict(zip(PARTS, own, strict=False)))
                far, text = np.concatenate(far), np.searchsorted(start, np.concatenate(far_at), side="right") - 1
                of = _slice_of(far, slices)
                order = np.argsort(of * len(size) + text)
                yield _record(PARTS, _lists(of[order], {"owners": owner[text[order]], "runs": far[order]}))

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            of = _slice_of(b.column("runs").to_numpy().view(np.uint64), slices)
            order = np.argsort(of)
            yield _record(PARTS, _lists(of[order], {c: b.column(c).to_numpy()[order] for c in b.schema.names}))

    texts = id_and_text(docs).select("doc_id", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("owner"), "text")
    table = rare.unionByName(others.select(F.col("run").alias("runs"), F.lit(0.0).alias("more"), F.col("gain").alias("gains")))
    parts = table.mapInArrow(sliced, _columns(PARTS)).unionByName(texts.mapInArrow(scored, _columns(PARTS)))
    parts = parts.repartition("slice").sortWithinPartitions("slice", F.isnull("gains"))
    found = parts.mapInArrow(look_up, _columns(SUMS))
    total = found.groupBy("owner").agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in [*SUMS][2:]))
    # Rows equal in id and text were summed together; each gets its share back.
    each = written(total, "token-scores").select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select(
        "doc_id",
        F.expr("n_tokens div copies").alias("n_tokens"),
        F.expr("n_known div copies").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("copies")).alias("base_score"),
        ((F.col("base_score") + F.col("gain")) / F.col("copies")).alias("score"),
    )

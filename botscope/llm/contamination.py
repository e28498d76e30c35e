"""Benchmark decontamination: finds test items that occur in training text.

Test items form a BM25 inverted index whose weights are scaled so that an item
scores 1 against itself.  Every text is cut into overlapping passages, each passage
is a query, and block-max WAND returns all items at or above a threshold.  Hits are
verified by the share of the item's word shingles, and of its answer's words, that
stand in the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botscope.llm import share
from botscope.llm.texts import as_texts, bound_batches, change_rows, id_and_text

K1, B = 1.2, 0.75
POSTING_BLOCK = 16
NOT_WORDS = bytes.maketrans(
    bytes(i for i in range(128) if not chr(i).isalnum()), b" " * sum(not chr(i).isalnum() for i in range(128))
)


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(NOT_WORDS).split()


def shingles_of(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Word shingles; fewer words than ``size`` form one shingle."""
    size = min(size, len(words))
    return set(zip(*(words[i:] for i in range(size)), strict=False)) if size else set()


class ItemIndex:
    """Inverted index of test items with the largest weight of every posting block."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int):
        self.ids, self.parts = [], []
        bags = []
        for item_id, text in items:
            words = words_of(text)
            if words:
                answer = words_of(re.split(r"(?<=[.!?])\s+|\n", text.strip())[-1])
                self.ids.append(item_id)
                self.parts.append((shingles_of(words, shingle_words), set(answer)))
                bags.append(Counter(words))
        self.longest = max((sum(b.values()) for b in bags), default=0)
        df = Counter(t for b in bags for t in b)
        mean = sum(sum(b.values()) for b in bags) / max(1, len(bags))
        self.terms = {t: i for i, t in enumerate(df)}
        postings: list[list[tuple[int, float]]] = [[] for _ in df]
        common_limit, self.common_share = max(2, len(bags) // 100), np.zeros(len(bags))
        for d, bag in enumerate(bags):
            long = K1 * (1 - B + B * sum(bag.values()) / mean)
            weight = {t: math.log(1 + (len(bags) - df[t] + 0.5) / (df[t] + 0.5)) * n * (K1 + 1) / (n + long) for t, n in bag.items()}
            own = sum(weight.values())
            for t, w in weight.items():
                postings[self.terms[t]].append((d, w / own))
            self.common_share[d] = sum(w for t, w in weight.items() if df[t] > common_limit) / own
        self.postings = postings
        self.block_max = [[max(w for _, w in p[i : i + POSTING_BLOCK]) for i in range(0, len(p), POSTING_BLOCK)] for p in postings]
        self.bound = np.array([*map(max, self.block_max), 0.0])
        rare = [p if len(p) <= common_limit else [] for p in postings] + [[]]
        self.rare_start = np.cumsum([0, *map(len, rare)])
        self.rare_item = np.array([d for p in rare for d, _ in p], np.int64)
        self.rare_weight = np.array([w for p in rare for _, w in p])

    def promising(self, terms: np.ndarray, threshold: float) -> np.ndarray:
        """Passages, by number, in which some item could reach the threshold.

        An item scores at most its rare terms found there plus all of its common ones.
        Passage k spans the stretches k and k + 1 of ``longest`` words.
        """
        many = self.rare_start[terms + 1] - self.rare_start[terms]
        at = np.repeat(np.arange(len(terms)), many)
        entry = np.arange(len(at)) - (np.cumsum(many) - many)[at] + self.rare_start[terms[at]]
        item, weight, stretch = self.rare_item[entry], self.rare_weight[entry], at // self.longest
        key = np.concatenate((stretch, stretch - 1)) * len(self.ids) + np.tile(item, 2)
        pairs, which = np.unique(key, return_inverse=True)
        most = np.bincount(which, np.tile(weight, 2), len(pairs)) + self.common_share[pairs % len(self.ids)]
        passages = np.unique(pairs[most >= threshold - 1e-9] // len(self.ids))
        if (self.common_share >= threshold).any():  # items made of common terms alone can be anywhere
            passages = np.arange(max(1, -(-len(terms) // self.longest)))
        return passages[passages >= 0] if len(terms) > self.longest else passages[:1] * 0

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` for a set of terms, by block-max WAND."""
        lists = [[self.postings[t][0][0], t, 0] for t in terms]
        found = []
        while lists:
            lists.sort()
            total, pivot = 0.0, None
            for k, (_, t, _) in enumerate(lists):
                total += self.bound[t]
                if total >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            # The blocks that may hold the pivot item bound its score more tightly.
            reach, following = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else len(self.ids)
            for _, t, at in lists[: pivot + 1]:
                posting, block = self.postings[t], at // POSTING_BLOCK
                while min(len(posting), (block + 1) * POSTING_BLOCK) > 0 and (
                    posting[min(len(posting), (block + 1) * POSTING_BLOCK) - 1][0] < item
                ):
                    block += 1
                    if block == len(self.block_max[t]):
                        break
                if block < len(self.block_max[t]):
                    reach += self.block_max[t][block]
                    following = min(following, posting[min(len(posting), (block + 1) * POSTING_BLOCK) - 1][0] + 1)
            if reach >= threshold and lists[0][0] == item:
                score = sum(self.postings[t][at][1] for _, t, at in lists[: pivot + 1])
                if score >= threshold:
                    found.append((item, score))
                target = item + 1
            else:
                target = item if reach >= threshold else max(item + 1, following)
            moved = []
            for entry in lists[: pivot + 1]:
                posting, at = self.postings[entry[1]], entry[2]
                while at < len(posting) and posting[at][0] < target:
                    at += 1
                if at < len(posting):
                    moved.append([posting[at][0], entry[1], at])
            lists = moved + lists[pivot + 1 :]
        return found

    def leaks(self, text: str, threshold: float, overlap: float, shingle_words: int) -> list[tuple[int, float, float]]:
        """(item_id, score, shared) of the items found in a text, each with its best passage."""
        words = words_of(text)
        if not self.longest or not words:
            return []
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        terms[terms < 0] = len(self.terms)
        best: dict[int, tuple[float, float]] = {}
        for i in self.promising(terms, threshold):
            passage = slice(i * self.longest, (i + 2) * self.longest)
            hits = self.search({*terms[passage].tolist()} - {len(self.terms)}, threshold)
            if not hits:
                continue
            shingles, present = shingles_of(words[passage], shingle_words), set(words[passage])
            for d, score in hits:
                question, answer = self.parts[d]
                if len(next(iter(question))) < shingle_words:
                    n = len(next(iter(question)))
                    shared = len(question & shingles_of_size(words[passage], n)) / len(question)
                else:
                    shared = len(question & shingles) / len(question)
                if shared >= overlap and len(answer & present) >= overlap * len(answer):
                    best[d] = max(best.get(d, (0.0, 0.0)), (shared, score))
        return [(self.ids[d], score, shared) for d, (shared, score) in best.items()]


def shingles_of_size(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Runs of exactly ``size`` words."""
    return set(zip(*(words[i:] for i in range(size)), strict=False))


def item_indexes(items: DataFrame, shingle_words: int, items_per_index: int) -> Iterator[ItemIndex]:
    """Indexes of at most about ``items_per_index`` items each, made one at a time, so that one always fits in a task."""
    rows = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shards = -(-rows.count() // items_per_index)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, shards)))
    return (ItemIndex([tuple(r) for r in rows.where(shard == k).collect()], shingle_words) for k in range(shards))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.7,
    overlap: float = 0.8,
    shingle_words: int = 5,
    items_per_index: int = 20_000,
) -> DataFrame:
    """(doc_id, item_id, score, shared): every test item found in a text.

    ``items`` holds (item_id, text), the last sentence of an item being its answer.
    An item counts as found when at least ``overlap`` of its word shingles and of its
    answer's words stand in one passage.  Items and texts without words, and nulls,
    match nothing; repeated rows each get their rows; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    fields = "doc_id long, item_id long, score double, shared double"
    plain, out = id_and_text(docs), docs.sparkSession.createDataFrame([], fields)
    for index in item_indexes(items, shingle_words, items_per_index):
        shared = share(docs.sparkSession, index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                found = defaultdict(list)
                for doc_id, text in zip(b.column("doc_id").to_pylist(), as_texts(b.column("text")), strict=True):
                    for item_id, score, part in shared.value.leaks(text, threshold, overlap, shingle_words):
                        for name, value in (("doc_id", doc_id), ("item_id", item_id), ("score", score), ("shared", part)):
                            found[name].append(value)
                kinds = {"doc_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64(), "shared": pa.float64()}
                yield pa.RecordBatch.from_arrays([pa.array(found[k], t) for k, t in kinds.items()], [*kinds])

        out = out.unionByName(plain.mapInArrow(search, fields))
    return out


def drop_leaking(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.7,
    overlap: float = 0.8,
    shingle_words: int = 5,
    items_per_index: int = 20_000,
) -> DataFrame:
    """Rows of ``docs`` in which :func:`find_leaks` finds no test item, with all their columns."""
    for index in item_indexes(items, shingle_words, items_per_index):
        shared = share(docs.sparkSession, index)

        def start(shared=shared):
            def clean(b: pa.RecordBatch) -> pa.RecordBatch:
                texts = as_texts(b.column("text"))
                return b.filter(pa.array([not shared.value.leaks(t, threshold, overlap, shingle_words) for t in texts], pa.bool_()))

            return clean

        docs = change_rows(docs, start)
    return docs

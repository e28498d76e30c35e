"""Language identification by cross-parsing against labelled text.

Each language keeps a suffix automaton over its most used words.  A text is parsed
into the longest phrases that the automaton contains; text of the same language
needs few phrases, foreign text many.  The language with the fewest phrases per
letter wins.  Phrases end at word ends, so each distinct word is parsed once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botscope.llm.texts import as_texts, bound_batches, change_rows, id_and_text

UNDETERMINED = "und"
WORD = r"[^\W\d_]+"
MAX_CACHED_WORDS = 400_000


class SuffixAutomaton:
    """All substrings of a text, as a minimal automaton built letter by letter."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new = len(length)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and c not in self.next[at]:
                self.next[at][c] = new
                at = link[at]
            if at >= 0:
                to = self.next[at][c]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(length)
                    self.next.append(dict(self.next[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    link[to] = link[new] = copy
                    while at >= 0 and self.next[at].get(c) == to:
                        self.next[at][c] = copy
                        at = link[at]
            last = new

    def phrases(self, text: str) -> int:
        """Number of longest matches that cover ``text`` from left to right; an unknown letter is one phrase."""
        steps, state, n = self.next, 0, 0
        for c in text:
            to = steps[state].get(c)
            if to is None and state:
                n += 1
                to = steps[0].get(c)
            if to is None:
                n += 1
                to = 0
            state = to
        return n + (state != 0)


class CrossParser:
    """Phrases per letter of whole texts against every language."""

    def __init__(self, words: dict[str, list[str]]):
        self.languages = sorted(words)
        self.automata = [SuffixAutomaton(f" {' '.join(words[x])} ") for x in self.languages]
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, len(self.languages) + 1), np.int64)

    def _add(self, word: str) -> None:
        row = self.rows[word] = len(self.rows)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = [*(a.phrases(f" {word} ") for a in self.automata), len(word)]

    def predict(self, text: str) -> tuple[str, float]:
        """Language with the fewest phrases per letter, and how clearly it beats the next one."""
        words = re.findall(WORD, text.lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if len(self.rows) > MAX_CACHED_WORDS:
            self.rows.clear()
        total = np.zeros(len(self.languages) + 1, np.int64)
        for at in range(0, len(words), 1 << 16):
            part = words[at : at + (1 << 16)]
            for word in set(part).difference(self.rows):
                self._add(word)
            total += self.table[np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))].sum(axis=0)
        rate = total[:-1] / total[-1]
        order = np.argsort(rate, kind="stable")
        if len(order) == 1:
            return self.languages[order[0]], 1.0
        best, second = rate[order[0]], rate[order[1]]
        return self.languages[order[0]], float(second / (best + second))


def learn_words(
    labelled: DataFrame, documents_per_language: int = 1500, words_per_language: int = 5000
) -> dict[str, list[str]]:
    """The most used words of every value of ``lang``, from at most about ``documents_per_language`` whole texts each.

    Which documents are read depends only on a hash of their id.  Rows without text
    or lang teach nothing.  Words are counted by Spark; the driver receives at most
    ``words_per_language`` words a language.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, documents_per_language / n)))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    ranked = words.groupBy("lang", "word").count().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    )
    top: dict[str, list[str]] = {}
    for r in ranked.where(F.col("place") <= words_per_language).orderBy("lang", "place").collect():
        top.setdefault(r["lang"], []).append(r["word"])
    return top


def identify_languages(docs: DataFrame, words: dict[str, list[str]]) -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text, from the words of :func:`learn_words`.

    ``lang_pred`` is ``und`` with score 0 when a text is null or has no letter, or when
    nothing was learned.  Ties go to the first language in alphabetical order.  One row
    per input row; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(words)  # bounded by learn_words

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = CrossParser(shared.value)
        for b in batches:
            found = [parser.predict(t) for t in as_texts(b.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return id_and_text(docs).mapInArrow(identified, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, words: dict[str, list[str]]) -> DataFrame:
    """Rows of ``docs`` whose text has a language, with that language in ``lang``; all other columns are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(words)  # bounded by learn_words

    def start():
        parser = CrossParser(shared.value)

        def identified(b: pa.RecordBatch) -> pa.RecordBatch:
            found = [parser.predict(t)[0] for t in as_texts(b.column("text"))]
            b = b.set_column(b.schema.get_field_index("lang"), "lang", pa.array(found, pa.string()))
            return b.filter(pa.array([x != UNDETERMINED for x in found], pa.bool_()))

        return identified

    return change_rows(docs, start)

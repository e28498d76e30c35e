"""Document quality by a learned decision list.

Every text is reduced to a few statistics.  Sequential covering learns from labelled
statistics when to drop a document: a rule grows by the threshold that sets bad
documents apart best, is pruned on rows it has not seen, and the documents it covers
are put aside before the next rule grows.  The list becomes one conditional
expression that Spark evaluates over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botscope.llm.labelled import labelled_sample
from botscope.llm.texts import as_bytes, bound_batches, id_and_text

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations", "n_digits"]
MIN_WORDS = 50

# What rules may test, as expressions over the counts.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
}

Rule = list[tuple[str, str, float]]  # conditions (measure, "<=" or ">", threshold), all of which must hold


def count_text(text: bytes) -> tuple[int, ...]:
    """The COUNTS of one UTF-8 text.

    Words end at ASCII white space.  Repeated words are those inside a window of three
    words that occurs more than once; a duplicate line equals an earlier one and has a word.
    """
    words = text.split()
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [x for x in text.split(b"\n") if x.strip(SPACES)]
    repeated = 0
    if len(words) > 3:
        h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        threes = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ h[1:-1]) * np.uint64(0xD6E8FEB86659FD93) ^ h[2:]
        ordered = np.sort(threes)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            inside = np.zeros(len(words), bool)
            at = np.flatnonzero(np.isin(threes, twice))
            for step in range(3):
                inside[at + step] = True
            repeated = int(inside.sum())
    return (
        len(words),
        int(len(text) - seen[0x80:0xC0].sum() - seen[[*SPACES]].sum()),
        int(seen[[*SYMBOLS]].sum()),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        int(seen[65:91].sum()),
        int(seen[33]),
        int(seen[48:58].sum()),
    )


def text_counts(docs: DataFrame, *also: str) -> DataFrame:
    """(doc_id, COUNTS...) of every whole text, null as empty, with the integer columns named in ``also``."""
    bound_batches(docs.sparkSession)
    names = ["doc_id", *also, *COUNTS]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = np.array([count_text(t) for t in as_bytes(b.column("text"))], np.int64).reshape(-1, len(COUNTS))
            kept = [b.column(c) for c in ("doc_id", *also)]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c) for c in rows.T.copy())], names)

    fields = "doc_id long, " + "".join(f"{c} int, " for c in also) + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text", *also).mapInArrow(counted, fields)


def measures() -> list[Column]:
    """The MEASURES as columns; a share of nothing is zero."""
    return [F.coalesce(F.try_divide(*map(F.expr, f"{e} / 1".split(" / ")[:2])), F.lit(0.0)).cast("double").alias(m) for m, e in MEASURES.items()]


def _covered(x: np.ndarray, rule: list[tuple[int, str, float]]) -> np.ndarray:
    tests = [x[:, f] <= t if op == "<=" else x[:, f] > t for f, op, t in rule]
    return np.logical_and.reduce(tests) if tests else np.ones(len(x), bool)


def _best_condition(x: np.ndarray, bad: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, str, float] | None:
    """The threshold with the largest information gain for bad rows."""
    p0, n0 = bad.sum(), (~bad).sum()
    before, best, most = np.log2(p0 / (p0 + n0)), None, 0.0
    for f, cut in enumerate(cuts):
        place = np.searchsorted(cut, x[:, f])  # x <= cut[i] exactly if place <= i
        p_low = np.cumsum(np.bincount(place[bad], minlength=len(cut) + 1))[:-1]
        n_low = np.cumsum(np.bincount(place[~bad], minlength=len(cut) + 1))[:-1]
        for op, p, n in (("<=", p_low, n_low), (">", p0 - p_low, n0 - n_low)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(p + n, 1)) - before), 0.0)
            if len(gain) and gain.max() > most + 1e-9:
                most, best = gain.max(), (f, op, float(cut[gain.argmax()]))
    return best


def learn_rules(
    x: np.ndarray, good: np.ndarray, names: list[str], max_rules: int = 16, max_conditions: int = 4, min_precision: float = 0.9
) -> list[Rule]:
    """Sequential covering of the rows that are not ``good``.

    Two thirds of the rows grow a rule, the others prune it.  Learning stops when a
    rule is right for less than ``min_precision`` of the rows that pruned it.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 101), method="lower")) for c in x.T] if len(x) else []
    left, growing, rules = np.ones(len(x), bool), np.arange(len(x)) % 3 != 2, []
    while len(rules) < max_rules:
        grow, prune = left & growing, left & ~growing
        rule: list[tuple[int, str, float]] = []
        while len(rule) < max_conditions:
            at = grow & _covered(x, rule)
            if good[at].all() or not good[at].any():
                break
            condition = _best_condition(x[at], ~good[at], cuts)
            if condition is None:
                break
            rule.append(condition)

        def worth(size: int, rule=rule, prune=prune) -> tuple[float, float]:
            at = prune & _covered(x, rule[:size])
            n = at.sum()
            return (float((~good[at]).sum() - good[at].sum()) / n if n else -1.0, -size)

        if not rule:
            break
        rule = rule[: max(range(1, len(rule) + 1), key=worth)]
        if worth(len(rule))[0] < 2 * min_precision - 1:
            break
        left &= ~_covered(x, rule)
        rules.append([(names[f], op, t) for f, op, t in rule])
    return rules


def kept_by(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression over the measures: false for the first rule that holds."""
    drops = [reduce(Column.__and__, [F.expr(f"`{m}` {op} {t!r}D") for m, op, t in rule]) for rule in rules]
    verdict = F.lit(True)
    for drop in reversed(drops):
        verdict = F.when(drop, F.lit(False)).otherwise(verdict)
    return verdict


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000) -> list[Rule]:
    """Learn rules from (doc_id, quality) labels of at most ``max_documents`` documents; no labels give no rules."""
    sample = labelled_sample(docs, labels, "quality", max_documents)
    rows = text_counts(sample, "label").select("doc_id", "label", *measures()).where(f"words >= {MIN_WORDS}").toPandas()
    rows = rows.sort_values(["doc_id", "label"])
    return learn_rules(rows[[*MEASURES]].to_numpy(float), rows["label"].to_numpy() == 1, [*MEASURES])


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_id, COUNTS..., base_failed, kept) for every whole text.

    ``base_failed`` marks texts under 50 words or with more than half of their words in
    repeated windows; they are not kept, and the rules decide on the rest.  A null
    text is empty; one row per input row; other columns are ignored.
    """
    counts = text_counts(id_and_text(docs)).withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words")
    )
    judged = counts.select("*", *measures()).withColumn("kept", ~F.col("base_failed") & kept_by(rules))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")

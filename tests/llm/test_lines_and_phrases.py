"""Fill-in-the-middle texts, line dedup and phrase mining against brute force.

All texts here are made up for the tests, the deliberately odd ones included.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from botscope.llm import fill_in_middle, line_index, phrases, queries
from botscope.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string, lang string, n long, form string, drop string, stretch string, high long"


def table(spark, texts: dict, lang=lambda i: "en"):
    """Documents whose further columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, lang(i), 0, "f", "d", "s", 1) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rng = random.Random(3)
    lines = ["The same line again", "  the SAME line again\t", "short", "ünï cödé", "ÜNÏ cödé lines", "a line, with: parts", "x" * 200]
    found = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 9))) for i in range(2, 60)}
    return found | {60: None, 61: "", 62: "\n\n", 63: "has <P> inside", 64: "é中<\U0001f600>S<", 65: "ab1" * 40_000, None: lines[0]}


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def slow_middle_last(doc_id, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest, n = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(), len(units)
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles_go_last_and_come_back(spark, texts):
    texts = texts | {i: "One two, 3 <é> vier!\n" * (i % 4) for i in range(100, 400)}
    found = by_id(fill_in_middle.restore(fill_in_middle.fill_in_middle(table(spark, texts))))
    assert {k: tuple(r)[1:6] for k, r in found.items()} == {k: slow_middle_last(k, t or "") for k, t in texts.items()}
    assert {k: r["restored"] for k, r in found.items()} == {k: t or "" for k, t in texts.items()}
    assert {r["form"] for r in found.values()} == {"plain", "psm", "spm"}


def test_cuckoo_filter_is_an_exact_set_of_fingerprints():
    rng = np.random.default_rng(1)
    cuckoo, held, every = CuckooFilter(), set(), np.arange(1, 3000, dtype=np.uint32)
    for i in range(100):
        some = rng.choice(every, rng.integers(0, 400))
        if i % 3:
            cuckoo.add(some)
            held |= set(some.tolist())
        else:
            cuckoo.remove(np.unique(some))
            held -= set(some.tolist())
        cuckoo = CuckooFilter(cuckoo.to_bytes())
        assert set(every[cuckoo.contains(every)].tolist()) == held and len(cuckoo) == len(held)


def slow_lines(texts: dict) -> dict:
    def key(line):
        k = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
        return k if len(k) >= 10 else None

    order = sorted(texts, key=lambda i: (i is not None, i or 0))
    first = {}
    for i in order:
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if key(x) is None or first[key(x)] == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def cleaned(index, docs) -> dict:
    return {k: tuple(r)[1:] for k, r in by_id(index.clean(docs)).items()}


@pytest.mark.parametrize("deliveries", [1, 3])
def test_first_document_keeps_a_line(spark, texts, deliveries):
    found = line_index.drop_repeated_lines(table(spark, texts), deliveries)
    assert {k: tuple(r)[1:] for k, r in by_id(found).items()} == slow_lines(texts)


def test_removed_documents_leave_no_trace(spark, texts, monkeypatch):
    monkeypatch.setattr(line_index, "LINES_PER_SHARD", 2)  # shards are split while the index grows
    docs = table(spark, texts)
    early, late = docs.where("doc_id < 5"), docs.where("doc_id >= 5 OR doc_id IS NULL")
    few = {k: t for k, t in texts.items() if k is not None and k < 5}
    one = line_index.LineIndex(spark).add(early)
    both = one.add(late)
    assert both.shards > one.shards and cleaned(both, docs) == slow_lines(texts)
    left = both.remove(late)
    assert cleaned(left, early) == slow_lines(few)
    assert cleaned(left.add(late), docs) == slow_lines(texts)
    emptied = left.remove(early)
    assert emptied.references().count() == 0
    assert sum(len(CuckooFilter(r["filter"])) for r in emptied.filters.collect()) == 0
    assert cleaned(both, docs) == slow_lines(texts)  # the older index still works


def slow_phrases(rows: list[tuple], least: int, limit: int) -> list[tuple]:
    total, count, out = Counter(), defaultdict(Counter), []
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in count.items():
        often, scored = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in often.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and p in (q[:2], q[1:]) for q, b in often.items()):
                continue
            cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:limit], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_collocations_equal_a_full_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "STRETCH_WORDS", 500)  # texts span several stretches
    monkeypatch.setattr(phrases, "PIECE_BYTES", 100)
    rng = random.Random(5)
    vocabulary = ["of", "the", "The", "ö", "中", "new", "york", "city", "a.b", "x\ty", "end.", "\n", "...", "Q?"] + [f"w{i}" for i in range(30)]
    text = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 120))) for _ in range(200)] + ["New York City " * 900, None, "", " \t "]
    rows = [(rng.choice(["en", "de", None, "und"]), t) for t in text]
    docs = spark.createDataFrame([(1, t, lang, 5, 6) for lang, t in rows], "doc_id long, text string, lang string, a long, rank long")
    found = phrases.collocations(docs, least=6, limit=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == slow_phrases(rows, 6, 40)


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    for _ in range(50):
        batches = [rng.zipf(1.3, 5000) % 5000 for _ in range(30)]
        every, times = np.unique(np.concatenate(batches), return_counts=True)
        summary = phrases.MisraGries(times.sum() // 40 + 1)
        for b in batches:
            summary.merge(*np.unique(b, return_counts=True))
            summary.waiting = summary.capacity * 9  # merge at once
        keys, counters = summary.counters()
        assert len(keys) <= summary.capacity and set(every[times >= 40]) <= set(keys)
        true = times[np.searchsorted(every, keys)]
        assert summary.missed < 40 and (counters <= true).all() and (counters + summary.missed >= true).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(none)).count() == 0
    assert line_index.drop_repeated_lines(none).count() == 0
    assert phrases.collocations(none).count() == 0


def test_queries_cover_all_documents(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    restored = queries.middle_last_documents(spark, odd).join(documents.withColumnRenamed("n", "_n"), "doc_id")
    same = F.col("restored_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)
    assert restored.where(same).count() == documents.count()
    lines = slow_lines({r["doc_id"]: r["text"] for r in documents.collect()})
    found = by_id(queries.distinct_lines(spark, odd))
    expected = {i: (n, d, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, d, kept) in lines.items()}
    assert {i: tuple(r)[1:] for i, r in found.items()} == expected
    rows = [(r["lang"], r["text"]) for r in documents.collect()]
    assert sorted(map(tuple, queries.phrase_collocations(spark, odd).collect())) == slow_phrases(rows, 10, 2000)

"""The corpus operators against brute force, round trips and held-out labels.

All texts here are made up for the tests, the deliberately odd ones included.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter
from math import log, log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
import zstandard
from tokenizers import Tokenizer

import corpus_pipeline
from botscope.llm import (
    bit_planes,
    byte_pairs,
    contamination,
    language,
    line_quality,
    quality_rules,
    queries,
    repeats,
    simhash,
    suffix_tree,
    warc,
)
from botscope.llm.components import connected_components
from botscope.llm.suffix_array import longest_repeats, suffix_array
from botscope.session import shared_root
from tests.conftest import tables_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id long, key string"


def words(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    """Odd rows: null, empty, blank, ties, copies, near copies, shared passages, a periodic and a long text."""
    shared, base = words(1, 120), words(2, 300)
    return {
        1: None,
        2: "",
        3: " \n\t ",
        4: base,
        5: base,
        6: base.replace(base.split()[150], "changed"),
        7: f"{words(3, 90)} {shared} {words(4, 50)}",
        8: f"{words(5, 20)}\n{shared}",
        9: f"é{shared[:401]}é ß 中",
        10: "ab" * 900,
        11: "x",
        12: words(6, 30_000),
        None: words(7, 80),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", 0, 0.5, 7, "k") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)  # with names that the operators use themselves


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(1)
    for _ in range(3000):
        text = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 14))]
        order = suffix_array(text)
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        for i, n in enumerate(longest_repeats(text, order)):
            others = [text[j : j + n] for j in range(len(text)) if j != i]
            assert n == 0 or text[i : i + n] in others
            assert i + n == len(text) or text[i : i + n + 1] not in [text[j : j + n + 1] for j in range(len(text)) if j != i]


def cut(texts: dict, length: int) -> dict:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for k, b in data.items():
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        starts = np.diff(np.concatenate(([0], gone.astype(int)))) == 1
        out[k] = (len(b), int(gone.sum()), int(starts.sum()), np.frombuffer(b, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("per_array", [1000, 4])
def test_repeated_strings_are_cut_to_the_byte(docs, texts, monkeypatch, per_array):
    monkeypatch.setattr(repeats, "CONTEXTS_PER_ARRAY", per_array)  # small arrays split the groups
    found = by_id(repeats.remove_repeats(docs, 400))
    assert {k: tuple(r)[1:4] + (bytes(r["kept"]),) for k, r in found.items()} == cut(texts, 400)


def test_texts_of_several_slices_lose_only_repeats(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE", 1024)
    found = by_id(repeats.remove_repeats(docs, 400))
    assert {k: tuple(r)[1:4] + (bytes(r["kept"]),) for k, r in found.items()} == cut(texts, 400)


def test_cut_texts_keep_their_columns(docs, texts):
    found = repeats.keep_unrepeated(docs, 400)
    assert found.columns == docs.columns
    rows, expected = by_id(found), cut(texts, 400)
    assert all(r["text"] == expected[k][3].decode(errors="ignore") and r["n_chars"] == len(r["text"]) for k, r in rows.items())


def slow_simhash(text: str | None) -> int:
    w = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, texts):
    found = by_id(simhash.near_duplicates(docs))
    prints = {k: slow_simhash(t) for k, t in texts.items()}
    assert {k: r["fingerprint"] for k, r in found.items()} == {k: f"{v:016x}" for k, v in prints.items()}
    group = {k: {k} for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[a]:
                    group[k] = group[a]
    assert all(r["component_id"] == min((x for x in group[k] if x is not None), default=None) for k, r in found.items())


def test_repeated_rows_keep_one_whole_text(spark):
    one, two, three, four = (words(seed, 200) for seed in (21, 22, 23, 24))
    rows = [(1, one), (1, one), (1, two), (2, two), (None, three), (None, three), (None, four), (5, four), (None, None), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(table)
    texts = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
    assert texts == sorted([(1, one), (1, two), (0, three), (5, four), (0, "")])
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in repeats.keep_unrepeated(kept, 400).collect()) == texts


def test_fingerprints_link_through_chains(spark):
    prints = [0, 3, 15, -1, -4, 15 << 40]  # 0-3-15 and -1-(-4) are two bits apart
    links = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), 2)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {0: 0, 3: 0, 15: 0, -1: -4, -4: -4}
    with pytest.raises(ValueError):
        simhash.similar_fingerprints(links, 3)


def test_components_of_a_long_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (1, 0)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_the_public_encoder(docs, texts):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoder = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for k, r in by_id(byte_pairs.encode_texts(docs, path, decode=True)).items():
        assert np.frombuffer(r["ids"], np.uint32).tolist() == encoder.encode_ordinary(texts[k] or "")
        assert bytes(r["decoded"]) == (texts[k] or "").encode() and r["n_tokens"] == len(r["ids"]) // 4
    pairs = byte_pairs.BytePairs(ranks)
    piece = b" internationalisation" * 3
    table = pairs.extend(piece, [])
    longer, edited = piece + b"swords", piece[:30] + b"qu" + piece[31:]
    assert pairs.encode_edited(longer, [*table], len(piece)) == pairs.walk(pairs.extend(longer, []))
    assert pairs.encode_edited(edited, table, 30) == pairs.walk(pairs.extend(edited, []))


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_return_every_id(docs, texts, bits):
    path = tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    found = by_id(bit_planes.read_token_ids(bit_planes.write_token_ids(docs, path, plane_bits=bits)))
    start = 0
    for k in sorted(texts, key=lambda x: -1 if x is None else x):
        ids = np.array([*plain.encode(texts[k] or "", add_special_tokens=False).ids, 2], np.uint32)
        assert tuple(found[k])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_planes_invert_and_pack_small_ids():
    ids = np.random.default_rng(1).integers(0, 50_000, 5001).astype(np.uint32)
    for bits in (1, 8):
        planes = [p.tobytes() for p in bit_planes.to_planes(ids, bits)]
        assert (bit_planes.from_planes(planes, len(ids), bits) == ids).all()
        assert len(zstandard.compress(planes[-1])) < 40


def test_words_looked_up_together_equal_the_tokenizer():
    with open(tokenizer_path("word_bpe_49k.json")) as f:
        ids = bit_planes.WordIds(f.read())
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice("aAbB.,,'s tTÉé́ Σς! \n1²\x1c\x85…ß中\0") for _ in range(rng.randint(0, 25)))
        assert ids.encode(text.encode()) == ids._ids(text).tobytes()


def test_language_needs_text_and_beats_other_languages(spark, docs, medium):
    found = queries.document_languages(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    held = found.where("held_out").toPandas()
    assert len(held) > 100 and (held["lang_pred"] == held["lang"]).mean() > 0.97 and held["score"].between(0, 1).all()
    rows = by_id(language.identify_languages(docs, {"xx": ["abc"], "yy": ["hgf"]}))
    assert [rows[k]["lang_pred"] for k in (1, 2, 3)] == ["und"] * 3
    assert {r["lang_pred"] for r in language.identify_languages(docs, {}).collect()} == {"und"}
    assert language.SuffixAutomaton("abcbc").phrases("bcbcabx") == 3


def test_quality_rules_learn_thresholds_and_count_exactly(spark, docs, texts):
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    good = ~((x[:, 0] > 0.8) | ((x[:, 1] <= 0.2) & (x[:, 2] > 0.5)))
    rules = quality_rules.learn_rules(x, good, ["a", "b", "c"])
    kept = spark.createDataFrame(x.tolist(), "a double, b double, c double").select(quality_rules.kept_by(rules)).toPandas().iloc[:, 0]
    assert (kept.to_numpy() == good).mean() > 0.97
    assert quality_rules.learn_rules(np.empty((0, 3)), np.empty(0, bool), ["a", "b", "c"]) == []
    text = "a b c\na b c\n# x|\n\n a b c"
    assert quality_rules.count_text(text.encode())[:5] == (11, 12, 2, 1, 9)
    assert len(quality_rules.judge_quality(docs, []).collect()) == len(texts)
    large = tables_dir("sf0.1")
    judged = queries.quality_rule_verdicts(spark, large).join(spark.read.parquet(f"{large}/labels.parquet"), "doc_id")
    judged = judged.where("NOT base_failed").toPandas()
    assert ((judged["quality"] == 1) == judged["kept"]).mean() > 0.98


def test_line_model_scores_held_out_documents(spark, docs, none, medium):
    scored = queries.line_quality_scores(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").toPandas()
    held = scored[scored["held_out"]]
    assert (held["predicted"] == held["quality"]).mean() > 0.95
    model = line_quality.fit_lines([], np.empty(0, bool))
    assert {r["score"] for r in line_quality.score_documents(docs, model).collect()} == {0.5}


def test_line_model_tells_prose_from_junk_within_a_document():
    # Made-up documents: good ones are prose, bad ones half prose and half junk.
    def document(seed: int, good: bool) -> tuple[bytes, int]:
        rng, n = random.Random(seed), 4 + seed % 5
        prose = [words(seed * 100 + i, 10).capitalize() + "." for i in range(2 * n if good else n)]
        junk = ["".join(rng.choice("#*$%&|<>0123456789!AZ ") for _ in range(60)) for _ in range(2 * n - len(prose))]
        return "\n".join(prose + junk).encode(), n

    good = np.arange(300) % 2 == 0
    model = line_quality.fit_lines([document(i, good[i])[0] for i in range(300)], good)
    for seed in range(1001, 1061, 2):
        text, n = document(seed, False)
        chances = model.line_chances(text)
        assert chances[:n].mean() > 0.5 and chances[n:].mean() < 0.1


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(3)
    potential, change = rng.normal(size=9), rng.normal(size=(2, 2))
    chance, pairs = line_quality.forward_backward(potential, np.array([4, 1, 4]), change)
    expected, counted = [], np.zeros((2, 2))
    for start, n in ((0, 4), (4, 1), (5, 4)):
        total, ones = 0.0, np.zeros(n)
        seen = np.zeros((2, 2))
        for code in range(2**n):
            y = [code >> i & 1 for i in range(n)]
            weight = np.exp(potential[start : start + n] @ y + sum(change[a, b] for a, b in zip(y, y[1:], strict=False)))
            total, ones = total + weight, ones + weight * np.array(y)
            for a, b in zip(y, y[1:], strict=False):
                seen[a, b] += weight
        expected.extend(ones / total)
        counted += seen / total
    assert np.allclose(chance, expected) and np.allclose(pairs, counted)


def test_search_returns_every_item_above_the_threshold():
    items = [(i, words(i, 25, "abc")) for i in range(120)]
    index = contamination.ItemIndex(items, 5)
    for seed in range(40):
        terms = {index.terms[w] for w in words(seed, 60, "abc").encode().split() if w in index.terms}
        scores = Counter()
        for t in terms:
            for item, weight in index.postings[t]:
                scores[item] += weight
        for threshold in (0.2, 0.4, 0.9):
            assert {i for i, _ in index.search(terms, threshold)} == {i for i, s in scores.items() if s >= threshold}


def test_leaks_are_found_in_any_case_and_position(spark, docs, none):
    item, short = words(50, 40) + ". " + words(51, 6), "one two three"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    rows = [(1, words(9, 500) + " " + item.upper() + " " + words(8, 33)), (2, words(9, 90)), (3, f"so {short}!"), (4, item[:90]), (5, None)]
    found = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (3, 2)]
    split = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items, items_per_index=2)
    assert sorted((r["doc_id"], r["item_id"]) for r in split.collect()) == [(1, 1), (3, 2)]
    assert contamination.find_leaks(docs, none.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_suffix_tree_scores(docs, texts):
    found = by_id(suffix_tree.score_texts(docs, docs))
    tokens = {k: (t or "").lower().encode().split() + [b""] for k, t in texts.items()}
    count = Counter(w for t in tokens.values() for w in t)
    total = sum(count.values())
    for k, t in tokens.items():
        base = sum(log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in t)
        r = found[k]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), len(t), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0
    assert suffix_tree.score_texts(docs.union(docs), docs).count() == 2 * len(texts)
    assert {r["n_known"] for r in suffix_tree.score_texts(docs, docs.limit(0)).collect()} == {0}


def slow_tree_scores(texts: list[str]) -> list[float]:
    """Log10 chance of every text by a tree of contexts up to three words, learned from all of them."""
    tokens = [t.encode().split() + [b""] for t in texts]
    seen = Counter(tuple(t[i : i + n]) for t in tokens for n in (1, 2, 3, 4) for i in range(len(t) - n + 1))
    one = {r[0]: n for r, n in seen.items() if len(r) == 1}
    follow: dict[tuple, dict] = {}
    for r, n in seen.items():
        if len(r) > 1 and n >= 2 and seen[r[:-1]] >= 10:
            follow.setdefault(r[:-1], {})[r[-1]] = n
    kept = {}

    def chance(context: tuple, word: bytes) -> float:
        if not context:
            return (one[word] + 0.5) / (sum(one.values()) + 0.5 * (len(one) + 1))
        shorter = chance(context[1:], word)
        if context not in follow:
            return shorter
        listed, total = follow[context], seen[context]
        if context not in kept:
            before = {w: chance(context[1:], w) for w in listed}
            rest, rest_before = (max(1e-12, 1 - x) for x in (sum(listed.values()) / total, sum(before.values())))
            kept[context] = sum(n / total * log(n / total / before[w]) for w, n in listed.items()) + rest * log(rest / rest_before)
        if kept[context] < 0.01:
            return shorter
        return (listed.get(word, 0) + (10 + total - sum(listed.values())) * shorter) / (total + 10)

    return [sum(log10(chance(tuple(t[max(0, i - 3) : i]), w)) for i, w in enumerate(t)) for t in tokens]


@pytest.mark.parametrize("broadcast", [1_000_000, 40, 0])
def test_suffix_tree_uses_every_frequent_context(spark, monkeypatch, broadcast):
    monkeypatch.setattr(suffix_tree, "BROADCAST_RUNS", broadcast)
    rng = random.Random(8)
    # After "a x y" comes "p", after "b x y" comes "q": only three words tell them apart.
    phrases = ["a x y p", "b x y q", "x", "y", "c c", *words(9, 300).split()]
    texts = ["", *(" ".join(rng.choices(phrases, [9, 9, 5, 5, 5, *[0.2] * 300], k=60)) for _ in range(40))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(suffix_tree.score_texts(rows, rows))
    assert [found[i]["score"] for i in range(len(texts))] == pytest.approx(slow_tree_scores(texts))


def test_suffix_tree_leaves_only_what_scoring_reads(spark, docs):
    folder = Path(shared_root(spark)) / "botscope"
    before = set(folder.glob("*"))
    suffix_tree.score_texts(docs, docs)
    assert {p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before} == {"word-counts", "suffix-tree", "token-scores"}


def test_suffix_tree_stores_a_row_for_each_text_not_for_each_run(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BROADCAST_RUNS", 0)
    folder = Path(shared_root(spark)) / "botscope"
    before = set(folder.glob("token-scores-*"))
    suffix_tree.score_texts(docs, docs)
    (stored,) = set(folder.glob("token-scores-*")) - before
    assert spark.read.parquet(str(stored)).count() == len(texts)


def test_frequent_runs_are_found_by_hash():
    rng = np.random.default_rng(3)
    near = np.arange(50, dtype=np.uint64) + np.uint64(7 << 40)  # all share their first bits
    runs = np.unique(np.concatenate((near, rng.integers(0, 2**63, 500).astype(np.uint64) * np.uint64(2))))
    gains = rng.random(len(runs))
    held, found = suffix_tree.RunGains(runs[::-1], gains[::-1]).find(np.concatenate((runs, runs + np.uint64(1))))
    expected = np.concatenate((np.ones(len(runs), bool), np.isin(runs + np.uint64(1), runs)))
    assert (held == expected).all() and (found[: len(runs)] == gains).all()


def test_runs_are_looked_up_by_batch():
    def part(**columns):
        return suffix_tree._record(suffix_tree.PARTS, {c: pa.array(x) for c, x in columns.items()})

    taken = []

    def parts():
        for b in (
            part(slice=[3], runs=[[5, 7]], more=[[0.0, 2.0]], gains=[[0.5, 0.0]]),
            part(slice=[3], runs=[[7]], more=[[0.0]], gains=[[0.25]]),  # a rare word that is a context too
            *(part(slice=[3], owners=[[i, i, i]], runs=[[5, 6, 7]]) for i in range(1, 4)),
            part(slice=[4], owners=[[9]], runs=[[5]]),  # nothing of the tree is in this slice
        ):
            taken.append(b)
            yield b

    found = []
    for b in suffix_tree.look_up(parts()):
        found += [(len(taken), r["owner"], r["n_known"], r["base_score"], r["gain"]) for r in b.to_pylist()]
    assert found == [(2 + i, i, 1, 2.0, 0.75) for i in range(1, 4)]  # no batch waits for a later one


def test_suffix_tree_learns_what_follows(spark):
    rng = random.Random(5)
    phrases = ["red fox", "blue sky", "old oak tree"]
    rows = spark.createDataFrame([(i, " ".join(rng.choices(phrases, k=50))) for i in range(60)], "doc_id long, text string")
    scored = suffix_tree.score_texts(rows.where("doc_id < 10"), rows.where("doc_id >= 10")).toPandas()
    assert (scored["score"] > 0.6 * scored["base_score"]).all()


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>\r\n\r\n" * 30
    pages = {1: None, 2: "short", 3: "short", 9: big, 4: big, 5: big + "x", 6: "", 8: big}
    rows = spark.createDataFrame([(i, f"http://a.example/{i}\n", h, "x") for i, h in pages.items()], "page_id long, url string, html string, digest string")
    found = {r["page_id"]: tuple(r)[1:] for r in warc.archive_pages(rows).collect()}
    for i, h in pages.items():
        body = (h or "").encode()
        again = 4 if h == big and i != 4 else None
        assert found[i] == (len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", again)
    assert warc.archive_pages(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        list(warc.records_in(iter([b"WARC/1.1\r\nContent-Length: 50\r\n\r\ncut off"])))


def test_operators_accept_empty_tables(none):
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    for found in (
        repeats.remove_repeats(none),
        simhash.near_duplicates(none),
        quality_rules.judge_quality(none, []),
        language.identify_languages(none, language.learn_words(none)),
        byte_pairs.encode_texts(none, ranks),
        suffix_tree.score_texts(none, none),
        line_quality.score_documents(none, line_quality.fit_lines([], np.empty(0, bool))),
        bit_planes.read_token_ids(bit_planes.write_token_ids(none, tokenizer_path("word_bpe_49k.json"))),
    ):
        assert found.count() == 0


def test_pipeline_cuts_passages_of_over_fifty_words(spark):
    passages = [words(1000 + i, 55) for i in range(30)]
    clean = {i: words(i, 80) for i in range(200, 260)}
    planted = {i: f"{words(i, 40)} {passages[i % 30]} {words(i + 100, 40)}" for i in range(300, 360)}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in (clean | planted).items()], "doc_id long, text string, lang string, source string, n_chars long")
    left = {i: r["text"] for i, r in by_id(corpus_pipeline.cut_repeated_passages(spark, docs, "")).items()}
    assert {i: left[i] for i in clean} == clean
    assert sum(passages[i % 30] not in left[i] and len(left[i]) < len(t) - 250 for i, t in planted.items()) >= 0.9 * len(planted)


def test_pipeline_keeps_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0.9 * docs.count() < kept.count() <= docs.count()
    tokens = corpus_pipeline.run(spark, odd)
    assert json.loads(tokens.schema.json())["fields"][0]["name"] == "doc_id" and tokens.count() > 800

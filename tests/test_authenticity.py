"""Coordination, trust and copied handles against brute force and small made-up cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from botscope.operators import graph as G
from botscope.plans import authenticity as A
from tests.conftest import duck
from tests.test_activity import POST_ROW, _post


def test_coordination_by_hand(spark, tmp_path):
    # Made up: 3 and 2 share a series, 2 and 5 another; 9 posts the same tags a day later, 8 in another order.
    series, other = "buy #A #b $c", "#x #x #y now"
    rows = [
        _post(1, 3, series), _post(2, 2, series.upper()), _post(3, 2, other), _post(4, 5, other), _post(5, 5, "#q #r #s"),
        _post(6, 9, series, "2023-03-02 00:00:00"), _post(7, 8, "#b #a #c"), _post(8, 6, "#a #b"), _post(9, None, series),
        _post(10, 4, series, "no time"),
    ]
    spark.createDataFrame(rows, POST_ROW).write.parquet(f"{tmp_path}/posts.parquet")
    got = sorted(tuple(r) for r in A.coordinated_accounts(spark, str(tmp_path)).collect())
    assert got == [(2, 2, 3, 2, 2), (3, 2, 3, 1, 1), (5, 2, 3, 2, 1), (8, 8, 1, 1, 0), (9, 9, 1, 1, 0)]


@pytest.mark.parametrize("hot_labels", [1, 10_000])
def test_components_equal_union_find(spark, monkeypatch, hot_labels):
    monkeypatch.setattr(G, "HOT_LABELS", hot_labels)
    rng = random.Random(4)
    # Made up: a long path, a star and random pairs.
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    root = {x: x for p in pairs for x in p}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    links = spark.createDataFrame(pairs, "account_a bigint, account_b bigint")
    assert {r.account_id: r.component_id for r in G.connected_components(links).collect()} == {x: find(x) for x in root}


def test_trust_equals_matrix_steps(spark, medium):
    links = duck(medium).execute(
        "SELECT DISTINCT a.follower_id, a.followee_id FROM follows a JOIN follows b "
        "ON a.follower_id = b.followee_id AND a.followee_id = b.follower_id WHERE a.follower_id <> a.followee_id"
    ).fetchall()
    seeds = {r[0] for r in duck(medium).execute("SELECT id FROM accounts WHERE verified").fetchall()}
    ids = sorted({a for a, _ in links})
    at = {x: i for i, x in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for a, b in links:
        m[at[a], at[b]] = 1
    degree = m.sum(axis=1)
    trust = np.array([x in seeds for x in ids], float)
    trust /= trust.sum()
    rounds = next(r for r in range(64) if 2**r >= len(ids))
    for _ in range(rounds):
        trust = trust / 2 + m @ (trust / degree) / 2
    got = {r.account_id: (r.links, r.trust) for r in A.account_trust(spark, medium).collect()}
    assert set(got) == set(ids)
    assert all(got[x][0] == degree[at[x]] and got[x][1] == pytest.approx(trust[at[x]] / degree[at[x]], abs=1e-12) for x in ids)


def test_trust_without_seeds_is_zero(spark):
    links = spark.createDataFrame([(1, 2)], "account_a bigint, account_b bigint")
    rows = G.spread_trust(links, spark.createDataFrame([(9,)], "account_id bigint")).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 0.0), (2, 1, 0.0)]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_impersonators_equal_all_pairs(spark, tmp_path):
    rng = random.Random(7)
    # Made-up handles over few letters, so that many are close; some have letters beyond the basic plane.
    handles = ["".join(rng.choice("ab_B\U0001d4d0") for _ in range(rng.randint(0, 8))) for _ in range(300)] + ["Alice_1", "alice1", "alcie1"]
    accounts = [(i, h, i % 4 == 0) for i, h in enumerate(handles)] + [(900, "ALICE1", True)]
    spark.createDataFrame(accounts, "id bigint, username string, verified boolean").write.parquet(f"{tmp_path}/accounts.parquet")
    plain = {i: h.lower().replace("_", "") for i, h, _ in accounts}
    expected = {
        (a, b): _edits(plain[a], plain[b])
        for a, _, fake in accounts if not fake
        for b, _, real in accounts if real and len(plain[b]) >= 5 and _edits(plain[a], plain[b]) <= 1
    }
    rows = A.handle_impersonators(spark, str(tmp_path)).collect()
    assert {(r.account_id, r.imitated_id): r.edits for r in rows} == expected and len(rows) == len(expected) > 50
    stored = {i: h for i, h, _ in accounts}
    assert all((r.username, r.imitated_username) == (stored[r.account_id], stored[r.imitated_id]) for r in rows)

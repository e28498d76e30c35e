"""Dump-file jobs and follow-graph queries against DuckDB and brute-force graph algorithms."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest

from botscope.operators.graph import connected_components, pagerank
from botscope.plans import dumps as D
from botscope.plans import graph as G
from tests.conftest import compare_with_sql

CASES = [
    (D.compact_post_dumps, D.COMPACT_POST_DUMPS_SQL),
    (D.dump_file_inventory, D.DUMP_FILE_INVENTORY_SQL),
    (D.posts_in_several_files, D.POSTS_IN_SEVERAL_FILES_SQL),
    (D.late_arriving_posts, D.LATE_ARRIVING_POSTS_SQL),
    (D.quarantine_bad_posts, D.QUARANTINE_BAD_POSTS_SQL),
    (G.expand_authors, G.EXPAND_AUTHORS_SQL),
    (G.seed_neighbourhood_sizes, G.SEED_NEIGHBOURHOOD_SIZES_SQL),
    (G.follower_overlap_by_topic, G.FOLLOWER_OVERLAP_BY_TOPIC_SQL),
    (G.two_hop_following, G.TWO_HOP_FOLLOWING_SQL),
    (G.mutual_follows, G.MUTUAL_FOLLOWS_SQL),
    (G.in_degree_histogram, G.IN_DEGREE_HISTOGRAM_SQL),
    (G.observed_vs_claimed_followers, G.OBSERVED_VS_CLAIMED_FOLLOWERS_SQL),
]


@pytest.mark.parametrize("scale", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql, request):
    tables = request.getfixturevalue(scale)
    compare_with_sql(query(spark, tables), tables, sql)


def test_expansion_cap(spark, odd):
    compare_with_sql(G.expand_authors(spark, odd, cap=2), odd, G.expand_authors_sql(2))


def _edges(tables):
    return duckdb.sql(
        f"SELECT DISTINCT follower_id, followee_id FROM read_parquet('{tables}/follows.parquet') "
        "WHERE follower_id <> followee_id"
    ).fetchall()


def test_pagerank_matches_power_iteration(spark, small):
    got = {r.account_id: r.rank for r in G.follower_pagerank(spark, small).collect()}
    e = _edges(small)
    nodes = sorted({a for a, _ in e} | {b for _, b in e})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([ix[a] for a, _ in e])
    dst = np.array([ix[b] for _, b in e])
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = np.zeros(n)
        np.add.at(contrib, dst, r[src] / out[src])
        new = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
        if np.max(np.abs(new - r) / new) < 1e-14:
            r = new
            break
        r = new
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[ix[v]]) / r[ix[v]] for v in nodes) < 1e-8


def test_components_match_union_find(spark):
    # Made-up links: a long chain (many rounds of propagation), a triangle and a pair.
    links = [(i, i + 1) for i in range(100, 140)] + [(1, 2), (2, 3), (1, 3), (50, 60)]
    df = spark.createDataFrame(links, "account_a bigint, account_b bigint")
    got = {r.account_id: r.component_id for r in connected_components(df).collect()}
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in parent}


def test_component_sizes(spark, small):
    rows = G.mutual_follow_components(spark, small).collect()
    sizes = Counter(r.component_id for r in rows)
    assert all(r.size == sizes[r.component_id] for r in rows)
    assert all(r.component_id <= r.account_id for r in rows)


def test_pagerank_of_empty_graph(spark):
    empty = spark.createDataFrame([], "follower_id bigint, followee_id bigint")
    assert pagerank(empty).count() == 0

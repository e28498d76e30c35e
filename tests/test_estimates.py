"""Estimates against exact values, and report shares against a small made-up set of predictions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from botscope.operators.features import collected_features
from botscope.plans import graph as G
from botscope.plans import model as M
from botscope.plans import topics as P
from botscope.plans.corpus import labelled_corpus
from botscope.schemas import NUMERIC_FEATURES
from tests.conftest import duck


def _sorted_values(df, column):
    return np.sort(df.where(F.col(column).isNotNull()).select(F.col(column).cast("double")).toPandas()[column].to_numpy())


def _within_rank(values, value, q, error) -> bool:
    """True when some rank of ``value`` lies within ``error`` of ``q``, as shares of all values."""
    low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
    n = len(values)
    return low < high and low - 1 <= (q + error) * n and high >= (q - error) * n


def test_feature_quantiles_are_close_in_rank(spark, medium):
    feats = collected_features(spark.read.parquet(f"{medium}/posts.parquet")).cache()
    rows = M.approx_feature_quantiles(spark, medium).collect()
    assert len(rows) == 5 * len(NUMERIC_FEATURES)
    exact = {c: _sorted_values(feats, c) for c in NUMERIC_FEATURES}
    assert [r for r in rows if not _within_rank(exact[r.feature], r.value, r.q, 0.01)] == []


def test_drift_compares_both_tables(spark, medium):
    sides = {
        "collected": collected_features(spark.read.parquet(f"{medium}/posts.parquet")).cache(),
        "train": labelled_corpus(spark, medium).where("split = 'train'").cache(),
    }
    rows = M.feature_drift(spark, medium).collect()
    assert {r.feature for r in rows} == set(NUMERIC_FEATURES)
    for r in rows:
        for side, table in sides.items():
            values = _sorted_values(table, r.feature)
            assert r[f"{side}_mean"] == pytest.approx(values.mean(), rel=1e-6)
            assert _within_rank(values, r[f"{side}_median"], 0.5, 0.01)


def test_follower_degree_quantiles_are_close_in_rank(spark, medium):
    degrees = duck(medium).execute(
        "SELECT count(DISTINCT follower_id) FROM follows WHERE follower_id <> followee_id GROUP BY followee_id"
    ).fetchnumpy()
    values = np.sort(next(iter(degrees.values())))
    rows = G.approx_follower_degree_quantiles(spark, medium).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    assert all(_within_rank(values, r.degree, r.q, 0.001) for r in rows)


def test_heavy_tags_agree_with_exact_counts(spark, medium):
    n = spark.read.parquet(f"{medium}/posts.parquet").select("id").distinct().count()
    uses = {r.tag: r.uses for r in P.top_tags(spark, medium).collect()}
    estimates = {r.tag: r.uses_estimate for r in P.approx_top_tags(spark, medium).collect()}
    assert {t for t, u in uses.items() if u >= 0.01 * n} <= set(estimates)
    assert all(abs(e - uses[t]) <= 0.001 * n and uses[t] >= 0.009 * n for t, e in estimates.items())


def test_consensus_counts_votes(spark, monkeypatch):
    # Made-up predictions: a majority each way, a tie, and an account without an id.
    votes = [("a", 1.0), ("a", 1.0), ("a", 0.0), ("b", 0.0), ("c", 1.0), ("c", 0.0), (None, 1.0)]
    monkeypatch.setattr(M, "detect_bots", lambda *_, **__: spark.createDataFrame(votes, "id string, prediction double"))
    got = {r.id: (r.observations, r.bot_votes, r.verdict) for r in M.prediction_consensus(spark, "").collect()}
    assert got == {"a": (3, 2, 1.0), "b": (1, 0, 0.0), "c": (2, 1, None), None: (1, 1, 1.0)}

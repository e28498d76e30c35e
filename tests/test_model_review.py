"""Explanations of verdicts and the choice of training data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from botscope.operators.model import load_model
from botscope.plans import model as M
from botscope.plans import model_review as R
from botscope.schemas import MODEL_FEATURES


def test_lower_medians_are_exact(spark):
    rng = np.random.default_rng(3)
    # Made-up values: many distinct, many equal, an even count, and a single one.
    groups = {"wide": rng.normal(size=20_001), "ties": rng.integers(0, 3, 5_000) * 1.0, "even": np.arange(10.0), "one": np.array([4.0])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    got = {r.k: r.median for r in R.lower_medians(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    assert got == {k: np.sort(v)[(len(v) - 1) // 2] for k, v in groups.items()}


@pytest.fixture(scope="module")
def chosen(spark, small, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('chosen')}/model"
    return path, R.choose_training_data(spark, small, path).collect()


def test_one_combination_is_chosen_and_stored(spark, small, chosen):
    path, rows = chosen
    best = [r for r in rows if r.chosen]
    assert len(best) == 1 and len({r.sources for r in rows}) == len(rows) > 1
    assert all(0 <= r.worst_auc <= r.mean_auc <= 1 for r in rows)
    assert best[0].mean_auc == max(r.mean_auc for r in rows)
    # The stored model gives the scores that the report claims for it.
    from botscope.plans.corpus import labelled_corpus

    test = M.labelled_test_rows(labelled_corpus(spark, small)).where("dataset = 'mixed-2017'")
    scored = M.scored_rows(load_model(path), test)
    area = R.curve_areas(scored, score="bot_probability", label="bot").first().areaUnderROC
    assert area is None or best[0].worst_auc <= area


def test_effects_are_differences_of_scores(spark, small, chosen):
    path, _ = chosen
    rows = R.explain_bot_verdicts(spark, small, path).cache()
    verdicts = {r.id: r.prediction for r in M.score_neighbourhoods(spark, small, path).collect()}
    per_id = rows.groupBy("id").agg(F.count_distinct("feature").alias("n"), F.min("bot_probability").alias("p"), F.max("bot_probability").alias("q"))
    found = per_id.collect()
    assert {r.id for r in found} == set(verdicts)
    assert all(r.n == len(MODEL_FEATURES) and r.p == r.q and (r.p > 0.5) == (verdicts[r.id] == 1.0) for r in found)
    assert rows.where("value = typical AND effect <> 0").isEmpty() and not rows.where("effect <> 0").isEmpty()
    # One feature again, set by hand for all profiles.
    typical = rows.where("feature = 'followers_count'").first().typical
    changed = R.profile_features(spark, small).withColumn("followers_count", F.lit(int(typical)))
    again = {r.id: r.bot_probability for r in M.scored_rows(load_model(path), changed).collect()}
    for r in rows.where("feature = 'followers_count'").collect():
        assert r.effect == pytest.approx(r.bot_probability - again[r.id], abs=1e-12)

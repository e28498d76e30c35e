"""Model jobs: metric arithmetic against Spark's evaluators, scoring laws and persistence."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from botscope.operators.metrics import binary_metrics
from botscope.operators.model import load_model, usable_for_fitting
from botscope.plans import model as M
from botscope.plans.corpus import labelled_corpus


def _evaluators(df, score, label, prediction):
    out = {}
    for m in ("areaUnderROC", "areaUnderPR"):
        out[m] = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName=m, numBins=0).evaluate(df)
    for m in ("accuracy", "weightedPrecision", "weightedRecall", "f1", "weightedFMeasure"):
        out[m] = MulticlassClassificationEvaluator(predictionCol=prediction, labelCol=label, metricName=m).evaluate(df)
    return out


def test_metrics_match_spark_evaluators_on_a_fixed_score(spark, medium):
    corpus = labelled_corpus(spark, medium).where("bot IS NOT NULL AND followers_friends_ratio IS NOT NULL")
    scored = corpus.select(
        "bot", (F.lit(1.0) / (F.lit(1.0) + F.col("followers_friends_ratio"))).alias("score")
    ).withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    got = {r.metric: r.value for r in binary_metrics(scored, score="score", label="bot").collect()}
    want = _evaluators(scored, "score", "bot", "prediction")
    for m, v in want.items():
        assert got[m] == pytest.approx(v, rel=1e-9), m


def test_metrics_with_ties_and_one_class(spark):
    # Made-up scores: tied scores across classes, and a group holding only bots.
    rows = [("a", 0.9, 1.0, 1.0), ("a", 0.9, 0.0, 1.0), ("a", 0.2, 0.0, 0.0), ("a", 0.6, 1.0, 1.0), ("b", 0.7, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, score double, label double, prediction double")
    got = {(r.g, r.metric): r.value for r in binary_metrics(df, keys=["g"]).collect()}
    want = _evaluators(df.where("g = 'a'"), "score", "label", "prediction")
    for m, v in want.items():
        assert got[("a", m)] == pytest.approx(v, rel=1e-9), m
    assert got[("b", "areaUnderROC")] is None
    assert got[("b", "accuracy")] == 1.0


def test_training_report_and_laws(spark, medium):
    run = M.fit_and_evaluate(spark, medium)
    values = {r.metric: r.value for r in run.metrics.collect()}
    assert set(values) == {"areaUnderROC", "areaUnderPR", "accuracy", "weightedPrecision", "weightedRecall", "f1", "weightedFMeasure"}
    assert all(0.0 <= v <= 1.0 for v in values.values())
    assert values["weightedRecall"] == pytest.approx(values["accuracy"])
    assert values["weightedFMeasure"] == pytest.approx(values["f1"])
    assert values["areaUnderROC"] > 0.8
    assert run.train_rows > 0 and run.test_rows > 0


def test_scoring_laws(spark, medium, tmp_path):
    path = str(tmp_path / "model")
    M.train_and_evaluate(spark, medium, path)
    model = load_model(path)
    from botscope.operators.features import collected_features
    from botscope.sources.tables import read_table

    feats = collected_features(read_table(spark, medium, "posts"))
    scored = model.transform(feats).withColumn("p", vector_to_array("probability"))
    bad = scored.where(
        (F.abs(F.col("p")[0] + F.col("p")[1] - 1.0) > 1e-9) | ((F.col("p")[1] > 0.5) != (F.col("prediction") == 1.0))
    )
    assert bad.count() == 0
    preds = M.detect_bots(spark, medium, model_path=path)
    assert preds.count() == feats.count()
    assert preds.exceptAll(M.detect_bots(spark, medium)).count() == 0  # a new fit on the same rows gives the same trees


def test_a_stored_model_is_scored_without_a_fit(spark, small, tmp_path, monkeypatch):
    current, candidate = str(tmp_path / "current"), str(tmp_path / "candidate")
    M.train_and_evaluate(spark, small, current)
    M.train_on_all_labels(spark, small, candidate)
    monkeypatch.setattr(M, "train_forest", None)  # any fit from here on fails
    votes = {r.prediction: r["count"] for r in M.detect_bots(spark, small, model_path=current).groupBy("prediction").count().collect()}
    pairs = M.compare_stored_models(spark, small, current, candidate).collect()
    assert {v: sum(r.observations for r in pairs if r.current == v) for v in votes} == votes
    assert all(r.current == r.candidate for r in M.compare_stored_models(spark, small, current, current).collect())
    assert M.refresh_predictions(spark, small, model_path=current).count() == sum(votes.values())
    report = M.keyword_account_report(spark, small, current).collect()
    assert report and all(r.bot_accounts + r.unclear_accounts <= r.accounts and r.bot_posts <= r.posts for r in report)


def test_leaving_out_datasets(spark, small):
    rows = {r.left_out: r for r in M.leave_out_each_dataset(spark, small).collect()}
    everything = rows.pop("none")
    train = labelled_corpus(spark, small).where("split = 'train'")
    own = {r.dataset: r["count"] for r in train.where(usable_for_fitting(train)).groupBy("dataset").count().collect()}
    assert {d: everything.train_rows - r.train_rows for d, r in rows.items()} == own
    assert everything.left_out_accuracy is None and all(0.0 <= r.left_out_accuracy <= 1.0 for r in rows.values())
    areas = {r.metric: r.value for r in M.train_and_evaluate(spark, small).collect()}
    assert everything.test_auc == pytest.approx(areas["areaUnderROC"])


def test_importances_and_reports(spark, medium):
    imp = M.feature_importances(spark, medium).collect()
    assert [r.slot for r in imp] == list(range(19))
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    sweep = M.threshold_sweep(spark, medium).orderBy("threshold").collect()
    recalls = [r.recall for r in sweep]
    assert recalls == sorted(recalls, reverse=True)
    test_rows = M.labelled_test_rows(M.build_training_corpus(spark, medium)).count()
    assert sum(r.rows for r in M.confusion_counts(spark, medium).collect()) == test_rows
    assert sum(r.rows for r in M.probability_calibration(spark, medium).collect()) == test_rows
    per = M.per_dataset_evaluation(spark, medium).collect()
    assert all(r.value is None or 0.0 <= r.value <= 1.0 for r in per)

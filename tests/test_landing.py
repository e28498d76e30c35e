"""Dump files in odd shapes and orders; all posts here are made up for the tests."""

from __future__ import annotations

import dataclasses
import io
import json

import pytest
from pyspark.sql import functions as F
from botscope.functions.times import parse_iso_time
from botscope.operators.messages import is_json_object
from botscope.operators.metrics import curve_areas
from botscope.plans.graph import approx_distinct_followers_per_seed
from botscope.plans.topics import select_topic_tweets


def test_only_one_json_object_is_a_message_value(spark):
    values = ['{"id": 1}', '{"id": 1} x', '{"id": 1}{"id": 2}', '{"id": 1}, {"id": 2}', '{"id": 1', "[1]", "7", ""]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(is_json_object(F.col("v"))).collect()
    assert [bool(r[0]) for r in got] == [True] + [False] * 7


def test_only_dates_are_times(spark):
    texts = ["12:34", "2023-05-01 12:34:56", "2023-05-01T12:34:56+02:00", "2023-05-01T12:34:56Z", "2023-05-01 12:34:56 Europe/Paris"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_time("t").isNotNull()).collect()
    assert [r[0] for r in got] == [False, True, True, True, False]


def test_area_under_pr_without_positives_is_zero(spark):
    scored = spark.createDataFrame([("a", 0.0, 0.2), ("a", 0.0, 0.7)], "dataset string, label double, score double")
    row = curve_areas(scored, ["dataset"]).first()
    assert row["areaUnderROC"] is None and row["areaUnderPR"] == 0.0


def test_a_second_selection_returns_its_own_rows(spark, small, tmp_path):
    first, second = (select_topic_tweets(spark, small, dst=str(tmp_path / "t")).count() for _ in range(2))
    assert first == second > 0


def test_follower_estimates_are_close(spark, medium):
    edges = spark.read.parquet(f"{medium}/follows.parquet").where("follower_id <> followee_id")
    exact = edges.groupBy(F.col("followee_id").alias("seed_id")).agg(F.count_distinct("follower_id").alias("exact"))
    both = approx_distinct_followers_per_seed(spark, medium).join(exact, "seed_id").toPandas()
    assert len(both) and ((both["followers_estimate"] / both["exact"] - 1).abs() < 0.05).all()

"""Feature table: edge rows for each rule, and the whole table against DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Row

from botscope.operators.features import account_features, filter_known_age
from botscope.plans.features import (
    COLLECTED_FEATURES_SQL,
    PROFILE_FEATURES_SQL,
    build_features,
    posts_features,
    profile_features,
)
from botscope.schemas import FEATURE_COLUMNS, OBSERVATION_COLUMNS
from botscope.sources.tables import table_path
from tests.conftest import compare_with_sql

BASE = dict(
    id="1",
    screen_name="ann",
    name="Ann",
    description="hi",
    created_at=dt.datetime(2023, 1, 1, 0, 0, 0),
    observed_at=dt.datetime(2023, 1, 1, 10, 0, 0),
    statuses_count=100,
    followers_count=50,
    friends_count=25,
    favourites_count=0,
    listed_count=0,
    default_profile=False,
    profile_use_background_image=True,
    verified=False,
)

OBS_DDL = (
    "id string, screen_name string, name string, description string, created_at timestamp, "
    "observed_at timestamp, statuses_count bigint, followers_count bigint, friends_count bigint, "
    "favourites_count bigint, listed_count bigint, default_profile boolean, "
    "profile_use_background_image boolean, verified boolean"
)


def features_of(spark, **changes):
    row = {**BASE, **changes}
    df = spark.createDataFrame([tuple(row[c] for c in OBSERVATION_COLUMNS)], OBS_DDL)
    out = filter_known_age(account_features(df)).collect()
    return out[0] if out else None


def test_base_row(spark):
    r = features_of(spark)
    assert r.user_age == 10.0 and r.tweet_freq == 10.0 and r.followers_friends_ratio == 2.0
    assert list(r.asDict()) == FEATURE_COLUMNS


def test_lengths_and_digits(spark):
    r = features_of(spark, screen_name="ann42", name="Ann 7", description="hello")
    assert (r.screen_name_length, r.name_length, r.description_length) == (5, 5, 5)
    assert (r.num_digits_in_screen_name, r.num_digits_in_name) == (2, 1)
    # Arabic-Indic three and an emoji: five code points, two ASCII digits.
    r = features_of(spark, name="a1٣2\U0001F600")
    assert (r.name_length, r.num_digits_in_name) == (5, 2)


def test_zero_and_negative_age(spark):
    r = features_of(spark, observed_at=BASE["created_at"])
    assert r.user_age == 0.0 and r.tweet_freq is None and r.followers_friends_ratio == 2.0
    r = features_of(spark, observed_at=dt.datetime(2022, 12, 31, 22, 0, 0))
    assert r.tweet_freq == -50.0


def test_float32_age_before_division(spark):
    r = features_of(spark, observed_at=dt.datetime(2023, 1, 1, 0, 6, 0), statuses_count=5)
    assert r.tweet_freq == 49.999999254941955


def test_friend_floor_and_null_defaults(spark):
    assert features_of(spark, friends_count=0).followers_friends_ratio == 50.0
    assert features_of(spark, friends_count=None).followers_friends_ratio == 50.0
    r = features_of(spark, name=None, description=None)
    assert (r.name_length, r.num_digits_in_name, r.description_length) == (0, 0, 0)
    r = features_of(spark, screen_name=None)
    assert r.screen_name_length is None and r.num_digits_in_screen_name is None


def test_unknown_age_drops(spark):
    assert features_of(spark, created_at=None) is None


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_collected_features_match_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    n = compare_with_sql(posts_features(spark, tables), tables, COLLECTED_FEATURES_SQL)
    assert n > 0


def test_known_counts(spark, small, medium):
    assert posts_features(spark, small).count() > 0


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_profile_features_match_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    compare_with_sql(profile_features(spark, tables), tables, PROFILE_FEATURES_SQL)


def test_job_writes_and_refuses_own_source(spark, small, tmp_path):
    dst = str(tmp_path / "features")
    written = build_features(spark, table_path(small, "posts"), dst)
    assert written.count() == posts_features(spark, small).count()
    with pytest.raises(ValueError):
        build_features(spark, dst, dst)


def test_plan_has_no_python(spark, small):
    plan = posts_features(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan

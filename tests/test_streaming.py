"""Streaming jobs: stream results equal batch results, across several batches and a restart."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from botscope.plans import features as Fe
from botscope.streaming import dumps as SD
from tests.conftest import compare_with_sql

PARTS = 3


def _split(spark, src, dst, table, order_col):
    """Write a table as PARTS files in ``order_col`` order, as if landed one after another."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    banded = df.withColumn("_band", F.ntile(PARTS).over(Window.orderBy(order_col)) - 1)
    paths = []
    for i in range(PARTS):
        p = f"{dst}/landing/{table}/{i}"
        banded.where(F.col("_band") == i).drop("_band").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(paths, tables, table, upto):
    for i, p in enumerate(paths[:upto]):
        target = tables / f"{table}.parquet" / f"file{i}"
        if not target.exists():
            shutil.copytree(p, target)


@pytest.fixture()
def landed(spark, odd, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(f"{odd}/keywords.parquet", tables / "keywords.parquet")
    posts = _split(spark, odd, str(tmp_path), "posts", "landed_at")
    messages = _split(spark, odd, str(tmp_path), "messages", "offset")
    return tables, posts, messages


def test_features_stream_over_batches_and_restart(spark, odd, landed, tmp_path):
    tables, posts, _ = landed
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    _land(posts, tables, "posts", 1)
    SD.stream_features(spark, str(tables), sink=sink, checkpoint=ck, max_files_per_trigger=1)
    _land(posts, tables, "posts", PARTS)
    out = SD.stream_features(spark, str(tables), sink=sink, checkpoint=ck, max_files_per_trigger=1)
    compare_with_sql(out, odd, Fe.COLLECTED_FEATURES_SQL)


def test_author_observations_do_not_depend_on_landing_order(spark, odd, landed):
    tables, posts, _ = landed
    for upto in range(1, PARTS + 1):
        _land(posts[::-1], tables, "posts", upto)  # newest files first
        out = SD.stream_author_observations(
            spark, str(tables), str(tables / "sink"), str(tables / "checkpoint"), max_files_per_trigger=1
        )
    compare_with_sql(out, odd, SD.STREAM_AUTHOR_OBSERVATIONS_SQL)
    shutil.copytree(posts[0], tables / "posts.parquet" / "again")  # a file that lands again changes no account
    SD.stream_author_observations(spark, str(tables), str(tables / "sink"), str(tables / "checkpoint"))
    assert spark.read.parquet(str(tables / "sink")).where(f"batch = {PARTS}").count() == 0


def test_new_authors_and_hourly_counts_stream(spark, odd, landed, tmp_path):
    tables, posts, _ = landed
    _land(posts, tables, "posts", PARTS)
    compare_with_sql(SD.stream_new_authors(spark, str(tables), max_files_per_trigger=1), odd, SD.STREAM_NEW_AUTHORS_SQL)
    compare_with_sql(
        SD.stream_keyword_hourly_counts(spark, str(tables), max_files_per_trigger=1), odd, SD.STREAM_KEYWORD_HOURLY_COUNTS_SQL
    )

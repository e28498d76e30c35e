"""Profile upsert, handle reports and relay-topic reports against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botscope.operators.messages import decode, quarantined
from botscope.plans import messages as M
from botscope.plans import profiles as P
from botscope.sources.tables import read_table
from tests.conftest import compare_with_sql

CASES = [
    (P.upsert_account_profiles, P.UPSERT_ACCOUNT_PROFILES_SQL),
    (P.handle_changes, P.HANDLE_CHANGES_SQL),
    (P.screen_name_collisions, P.SCREEN_NAME_COLLISIONS_SQL),
    (P.creation_cohorts, P.CREATION_COHORTS_SQL),
    (M.decode_messages, M.DECODE_MESSAGES_SQL),
    (M.consumer_progress, M.CONSUMER_PROGRESS_SQL),
    (M.idle_periods, M.IDLE_PERIODS_SQL),
    (M.message_runs_batch, M.MESSAGE_RUNS_SQL),
    (M.distinct_posts_batch, M.STREAM_DISTINCT_POSTS_SQL),
]


@pytest.mark.parametrize("scale", ["medium", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql, request):
    tables = request.getfixturevalue(scale)
    compare_with_sql(query(spark, tables), tables, sql)


def test_upsert_in_batches_equals_one_merge(spark, odd, tmp_path):
    accounts = P.fetched_candidates(read_table(spark, odd, "accounts"))
    posts = P.post_candidates(read_table(spark, odd, "posts"))
    whole = P.merge_profiles(None, accounts.unionByName(posts))
    halves = posts.randomSplit([0.5, 0.5], seed=7)
    first = P.merge_profiles(None, halves[1])
    first.write.parquet(str(tmp_path / "v1"))
    second = P.merge_profiles(spark.read.parquet(str(tmp_path / "v1")), accounts.unionByName(halves[0]))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, second.collect()))


def test_quarantine_takes_malformed_values(spark):
    # Made-up messages: a good post, a truncated one, a heartbeat and a bare array.
    rows = [
        (b"kw", b'{"id": 1, "date": "2023-01-01T00:00:00+00:00"}', 0, 0),
        (b"kw", b'{"id": 2, "date": "2023-', 0, 1),
        (b"null_message", b"null_1", 0, 2),
        (b"kw", b"[1, 2]", 0, 3),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, partition int, offset bigint").withColumn(
        "timestamp", F.current_timestamp()
    )
    decoded = decode(df)
    assert sorted(r.offset for r in quarantined(decoded).collect()) == [1, 3]
    assert [r.offset for r in decoded.where("parsed_ok").collect()] == [0]


def test_runs_that_cross_offset_ranges_are_joined(spark, small, monkeypatch):
    monkeypatch.setattr("botscope.operators.messages.RANGE_OFFSETS", 3)
    compare_with_sql(M.message_runs_batch(spark, small), small, M.MESSAGE_RUNS_SQL)
    compare_with_sql(M.idle_periods(spark, small), small, M.IDLE_PERIODS_SQL)

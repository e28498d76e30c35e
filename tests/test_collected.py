"""The merged post table: equal to its statement, whatever the order, batches and repeats of its inputs."""

from __future__ import annotations

import json

import pytest

from botscope.streaming import changes, collected
from tests.conftest import compare_with_sql, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_its_statement(spark, scale):
    assert compare_with_sql(collected.merge_collected_posts(spark, tables_dir(scale)), tables_dir(scale), collected.MERGED_POSTS_SQL) > 0


def test_parts_in_any_order_and_twice_give_the_same_table(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "FOLD_AFTER", 2)
    whole = sorted(map(str, collected.merge_collected_posts(spark, small).collect()))
    posts = spark.read.parquet(f"{small}/posts.parquet")
    messages = spark.read.parquet(f"{small}/messages.parquet")
    places = {"dst": f"{tmp_path}/posts-table", "sink": f"{tmp_path}/log", "checkpoint": f"{tmp_path}/state"}
    for part in (2, 0, 1, 0):  # the last run brings known rows again
        posts.where(f"file_pos % 3 = {part}").write.mode("append").parquet(f"{tmp_path}/posts.parquet")
        messages.where(f"offset % 3 = {part}").write.mode("append").parquet(f"{tmp_path}/messages.parquet")
        merged = collected.merge_collected_posts(spark, str(tmp_path), max_files_per_trigger=1, **places)
    assert sorted(map(str, merged.collect())) == whole


def test_unusable_messages_and_wrong_types(spark):
    # Made-up messages: fields of other types, ids that are no whole numbers, broken text and a heartbeat.
    values = [
        {"id": 1, "rawContent": 5, "lang": "en", "user": {"id": "7"}, "likeCount": 2.5, "replyCount": 3, "date": "2023-01-02 03:04:05"},
        {"id": 2, "user": None},
        {"id": "3"}, {"id": 4.5}, {"rawContent": "x"}, [1], 6,
    ]
    texts = [json.dumps(v) for v in values] + ['{"id": 8', '{"id": 9} x', ""]
    rows = [(b"k", 0, i, t.encode()) for i, t in enumerate(texts)] + [(b"k", 0, 90, None), (b"null_message", 0, 91, b"null")]
    read = collected.read_messages(spark.createDataFrame(rows, "key binary, partition int, offset bigint, value binary")).collect()
    assert {r.offset for r in read if r.id is None} == {2, 3, 4, 5, 6, 7, 8, 9, 90}
    first, second = (r for r in read if r.id is not None)
    assert (first.rawContent, first.lang, first.author_id, first.like_count, first.reply_count) == (None, "en", None, None, 3)
    assert str(first.posted_at) == "2023-01-02 03:04:05" and second.author_id is None

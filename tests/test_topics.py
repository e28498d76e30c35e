"""Keyword selection and post reports against DuckDB, plus the exact two-stage top-n."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botscope.operators.topics import newest_rows, select_topic_posts, top_n_per_group
from botscope.plans import topics as T
from tests.conftest import compare_with_sql

CASES = [
    (T.keyword_catalogue, T.KEYWORD_CATALOGUE_SQL),
    (T.topic_selection, T.SELECT_TOPIC_TWEETS_SQL),
    (T.tweets_per_keyword, T.TWEETS_PER_KEYWORD_SQL),
    (T.topic_authors, T.TOPIC_AUTHORS_SQL),
    (T.engaged_posts_daily, T.ENGAGED_POSTS_DAILY_SQL),
    (T.keyword_cooccurrence, T.KEYWORD_COOCCURRENCE_SQL),
    (T.top_tags, T.TOP_TAGS_SQL),
    (T.top_authors_per_keyword, T.TOP_AUTHORS_PER_KEYWORD_SQL),
    (T.author_activity, T.AUTHOR_ACTIVITY_SQL),
    (T.keyword_engagement_summary, T.KEYWORD_ENGAGEMENT_SUMMARY_SQL),
    (T.new_authors_per_day, T.NEW_AUTHORS_PER_DAY_SQL),
    (T.language_mix_per_keyword, T.LANGUAGE_MIX_PER_KEYWORD_SQL),
]


@pytest.mark.parametrize("scale", ["medium", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql, request):
    tables = request.getfixturevalue(scale)
    compare_with_sql(query(spark, tables), tables, sql)


@pytest.mark.parametrize("cap", [1, 3])
def test_cap_cuts_rows(spark, odd, cap):
    n = compare_with_sql(T.topic_selection(spark, odd, cap=cap), odd, T.selection_sql(cap))
    assert n <= 27 * cap


def test_selection_is_stored_by_keyword(spark, small, tmp_path):
    dst = str(tmp_path / "sel")
    stored = T.select_topic_tweets(spark, small, dst=dst)
    assert stored.count() == T.topic_selection(spark, small).count()
    assert any(p.name.startswith("keyword=") for p in tmp_path.joinpath("sel").iterdir())


def test_top_n_matches_a_plain_sort(spark):
    # Made-up rows: one hot group with many ties, a small group, a NULL group key.
    rows = [("hot", i % 7, i) for i in range(500)] + [("cold", 1, 1), ("cold", 1, 2), (None, 5, 9)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").desc()], 4, salt_col="id", buckets=8)
    got = {(r.g, r.id) for r in got.collect()}
    want = set()
    for g in {"hot", "cold", None}:
        best = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], -r[2]))[:4]
        want |= {(r[0], r[2]) for r in best}
    assert got == want


@pytest.mark.parametrize("n", [1, 60, 2500])
def test_old_rows_of_large_groups_are_dropped_before_ranking(spark, n):
    # Made-up rows: a group with a row a minute, one with many equal times, one without times, a small one.
    rows = spark.range(3000).selectExpr("id", "explode(array('spread', 'burst', 'unknown', if(id < 3, 'small', 'spread2'))) AS g").selectExpr(
        "id", "g", "CASE g WHEN 'burst' THEN timestamp_seconds(60 * (id div 1000)) WHEN 'unknown' THEN NULL ELSE timestamp_seconds(60 * id) END AS at"
    )
    order = [F.col("at").desc_nulls_last(), F.col("id").desc()]
    left = newest_rows(rows, ["g"], "at", n)
    best = [sorted(map(tuple, top_n_per_group(x, ["g"], order, n, salt_col="id").collect()), key=str) for x in (rows, left)]
    assert best[0] == best[1]
    sizes = {r["g"]: r["count"] for r in left.groupBy("g").count().collect()}
    assert sizes["spread"] == n and sizes["burst"] == 1000 * -(-n // 1000) and sizes["unknown"] == 3000 and sizes["small"] == min(n, 3)


def test_tags_follow_word_boundaries(spark):
    # Made-up post texts covering the tag rules.
    texts = ["#BTC and $btc", "a#kw x", "#kwx", "＃kw", "(#Kw)", "#kw_1,#two"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from botscope.functions.tags import post_tags

    got = [sorted(r[0]) for r in df.select(post_tags("t")).collect()]
    assert got == [["btc"], [], ["kwx"], [], ["kw"], ["kw_1", "two"]]


def test_all_copies_of_a_post_are_merged_before_it_is_selected(spark):
    # Made-up posts: (id, text, replies, likes), each with copies that differ.
    rows = [
        (1, "#btc", 9, 9), (1, "#btc", 9, 50),
        (2, "#btc", 9, 3), (2, "#btc", 3, 9),
        (3, "#btc now", 9, 9), (3, "without a tag", 9, 9),
        (4, "#btc", 9, 9), (4, "a #eth", 9, 9),
        (5, "no tag", 99, 99), (6, "#btc", 1, 99),
    ]
    posts = spark.createDataFrame(rows, "id long, rawContent string, replyCount long, likeCount long").selectExpr(
        "*", "likeCount AS retweetCount", "'en' AS lang", "'2023-05-01T00:00:00+00:00' AS date", "named_struct('id', 7L) AS user"
    )
    keywords = spark.createDataFrame([(0, "BTC"), (1, "eth")], "pos int, name string")
    found = select_topic_posts(posts, keywords).select("keyword", "id", "rawContent", "reply_count", "like_count")
    assert sorted(map(tuple, found.collect())) == [
        ("btc", 1, "#btc", 9, 50),
        ("btc", 2, "#btc", 9, 9),
        ("btc", 3, "without a tag", 9, 9),
        ("btc", 4, "a #eth", 9, 9),
        ("eth", 4, "a #eth", 9, 9),
    ]

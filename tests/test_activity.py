"""Author activity and follower history against their DuckDB statements and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from botscope.plans import activity, authenticity, graph
from tests.conftest import compare_with_sql, tables_dir

CASES = [
    (activity.posting_rhythm, activity.POSTING_RHYTHM_SQL),
    (activity.mention_network, activity.MENTION_NETWORK_SQL),
    (graph.follower_history, graph.FOLLOWER_HISTORY_SQL),
    (activity.keyword_surges, activity.KEYWORD_SURGES_SQL),
    (authenticity.coordinated_accounts, authenticity.COORDINATED_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=lambda v: getattr(v, "__name__", ""))
def test_matches_its_statement(spark, job, sql, scale):
    assert compare_with_sql(job(spark, tables_dir(scale)), tables_dir(scale), sql, rel=1e-6) > 0


def test_follower_history_by_hand(spark, tmp_path):
    # Made up: 1 and 2 follow 9; 1 leaves, returns and leaves again; 2 has followed since an unknown time.
    def day(month, number):
        return dt.datetime(2023, month, number)

    follows = [(1, 9, day(1, 1)), (1, 9, day(1, 1)), (1, 9, day(2, 5)), (2, 9, None), (9, 9, day(1, 1))]
    unfollows = [(1, 9, day(1, 9)), (1, 9, day(1, 10)), (1, 9, day(3, 1)), (3, 9, day(4, 1))]
    spark.createDataFrame(follows, "follower_id bigint, followee_id bigint, followed_at timestamp").write.parquet(f"{tmp_path}/follows.parquet")
    spark.createDataFrame(unfollows, "follower_id bigint, followee_id bigint, unfollowed_at timestamp").write.parquet(f"{tmp_path}/unfollows.parquet")
    got = sorted((r.month.month, r.gained, r.lost, r.followers) for r in graph.follower_history(spark, str(tmp_path)).collect())
    assert got == [(1, 1, 1, 1), (2, 1, 0, 2), (3, 0, 1, 1)]


def _post(number, author, text, at="2023-03-01 10:00:00", file="a.json"):
    """A made-up post row with the fields that reports on behaviour read."""
    return (number, file, number, at, text, None if author is None else (author,))


POST_ROW = "id bigint, source_file string, file_pos int, date string, rawContent string, user struct<id: bigint>"


def test_surges_by_hand(spark, tmp_path):
    # Made up: one post an hour for eight days, then 5 posts in one hour, 4 of them by one account.
    start = dt.datetime(2023, 3, 1)
    quiet = [_post(i, i, "#btc", str(start + dt.timedelta(hours=i))) for i in range(192)]
    loud = [_post(1000 + i, 7 if i < 4 else None, "#btc $btc", "2023-03-09 00:30:00") for i in range(5)]
    # The larger text decides which tags the post has, so this one does not count.
    unlike = [_post(2000, 1, "#btc", "2023-03-09 00:40:00"), _post(2000, 1, "zzz", "2023-03-09 00:40:00", "b.json")]
    spark.createDataFrame(quiet + loud + unlike, POST_ROW).write.parquet(f"{tmp_path}/posts.parquet")
    spark.createDataFrame([("BTC",), (None,)], "name string").write.parquet(f"{tmp_path}/keywords.parquet")
    hours = activity.keyword_surges(spark, str(tmp_path)).orderBy("hour_start").collect()
    assert [h.surge for h in hours] == [None] * 168 + [False] * 24 + [True]
    assert hours[-1][2:] == (5, 1.0, True, 1, 4)

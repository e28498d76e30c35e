"""Keyword jobs and reports over collected posts.

The selection job reproduces the collector's keyword search on a post table:
engaged posts carrying a catalogue keyword as a hashtag or cashtag, newest
first, capped per keyword.  The reports describe volume, authors, tags and
languages per keyword without the engagement filter or the cap.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botscope.functions.paths import topic_from_path
from botscope.functions.tags import TAG_PATTERN
from botscope.operators.topics import (
    DEFAULT_CAP,
    distinct_posts,
    engaged,
    heavy_tags,
    keyword_pairs,
    keyword_rows,
    matched_posts,
    posts_per_keyword,
    select_topic_posts,
    top_n_per_group,
    top_tags as rank_tags,
)
from botscope.session import fresh_path, use_utc, written
from botscope.sources.dumps import append_by_topic
from botscope.sources.tables import read_table

log = logging.getLogger(__name__)


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "posts")


def _keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keywords")


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matched_posts(_posts(spark, tables_dir), _keywords(spark, tables_dir))


def keyword_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword catalogue in file order (``pos``), repeats, case variants and NULL kept."""
    return _keywords(spark, tables_dir).select(F.col("pos").cast("int"), "name")


def topic_selection(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Lazy keyword selection: engaged matching posts, newest ``cap`` per keyword."""
    return select_topic_posts(_posts(spark, tables_dir), _keywords(spark, tables_dir), cap)


def select_topic_tweets(
    spark: SparkSession, tables_dir: str, dst: str | None = None, cap: int = DEFAULT_CAP, run: str | None = None
) -> DataFrame:
    """Append the keyword selection to storage partitioned by keyword and return it.

    Each run appends, but a named ``run`` that is repeated adds nothing; the
    per-keyword counts, zero for keywords without posts, are logged.
    """
    dst = dst or fresh_path(spark, "topic-posts")
    stored = written(topic_selection(spark, tables_dir, cap), "topic-selection")
    append_by_topic(stored, dst, fmt="parquet", run=run)
    counts = posts_per_keyword(stored, _keywords(spark, tables_dir))
    for row in counts.orderBy("keyword").collect():
        log.info("keyword %s: %d posts selected", row.keyword, row.posts)
    return stored.select(
        "keyword", "id", "posted_at", "author_id", "rawContent", "lang", "reply_count", "like_count", "retweet_count"
    )


def tweets_per_keyword(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Selected posts per catalogue keyword after the cap, 0 for keywords without any."""
    return posts_per_keyword(topic_selection(spark, tables_dir, cap), _keywords(spark, tables_dir))


def topic_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (topic, author) pairs of the dump files; 'kw' and 'kw_tweets' are different topics."""
    posts = _posts(spark, tables_dir).where(F.col("user").isNotNull())
    return posts.select(topic_from_path("source_file").alias("topic"), F.col("user.id").alias("author_id")).distinct()


def engaged_posts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engaged matching posts per keyword and UTC day, without the per-keyword cap."""
    m = _matches(spark, tables_dir).where(engaged())
    return m.groupBy("keyword", F.to_date("posted_at").alias("day")).agg(F.count(F.lit(1)).alias("posts"))


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts carrying both keywords of an unordered pair (keyword_a < keyword_b)."""
    pairs = keyword_pairs(_matches(spark, tables_dir).select("keyword", "id"), "id")
    return pairs.select("keyword_a", "keyword_b", F.col("items").alias("posts"))


def top_tags(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most used hashtags and cashtags over all posts, ranked 1..n."""
    return rank_tags(_posts(spark, tables_dir), n)


def approx_top_tags(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter tags: every tag on at least ``min_share`` of distinct posts."""
    return heavy_tags(_posts(spark, tables_dir), min_share)


def top_authors_per_keyword(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per keyword, the ``n`` authors with most matching posts (ties: smaller author id)."""
    m = _matches(spark, tables_dir).where(F.col("author_id").isNotNull())
    per_author = m.groupBy("keyword", "author_id").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_n_per_group(
        per_author,
        ["keyword"],
        [F.col("posts").desc(), F.col("author_id").asc()],
        n,
        salt_col="author_id",
        rank_col="rank",
    )
    return ranked.select("keyword", F.col("rank").cast("int"), "author_id", "posts")


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: distinct posts, first and last post time, keywords touched, likes."""
    by_id = distinct_posts(_posts(spark, tables_dir)).where(F.col("author_id").isNotNull())
    stats = by_id.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("posted_at").alias("first_post"),
        F.max("posted_at").alias("last_post"),
        F.sum("like_count").cast("bigint").alias("likes"),
    )
    kws = (
        _matches(spark, tables_dir)
        .where(F.col("author_id").isNotNull())
        .select("author_id", "keyword")
        .distinct()
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("keywords"))
    )
    out = stats.join(kws, "author_id", "left")
    return out.select(
        "author_id", "posts", "first_post", "last_post", F.coalesce("keywords", F.lit(0).cast("bigint")).alias("keywords"), "likes"
    )


def keyword_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: matching posts, engaged ones, like and retweet sums, mean likes."""
    m = _matches(spark, tables_dir)
    out = m.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(engaged()).alias("engaged"),
        F.sum("like_count").cast("bigint").alias("likes"),
        F.sum("retweet_count").cast("bigint").alias("retweets"),
    )
    return out.withColumn("mean_likes", F.col("likes") / F.col("posts"))


def new_authors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword and UTC day, the authors whose first matching post falls on that day."""
    m = _matches(spark, tables_dir).where(F.col("posted_at").isNotNull() & F.col("author_id").isNotNull())
    first = m.groupBy("keyword", "author_id").agg(F.min("posted_at").alias("first_at"))
    return first.groupBy("keyword", F.to_date("first_at").alias("day")).agg(F.count(F.lit(1)).alias("new_authors"))


def language_mix_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword and language (NULL its own group): matching posts and their share."""
    per_lang = _matches(spark, tables_dir).groupBy("keyword", "lang").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("keyword"))
    return per_lang.withColumn("share", F.col("posts") / total)


def approx_distinct_authors_per_keyword(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct authors per keyword from a HyperLogLog++ sketch.

    Copies of a post need no merging here (they share the author), so matches
    flow straight into per-task sketches that are merged per keyword.
    """
    m = keyword_rows(_posts(spark, tables_dir), _keywords(spark, tables_dir), {"author_id": F.col("user.id")})
    m = m.where(F.col("author_id").isNotNull())
    return m.groupBy("keyword").agg(F.approx_count_distinct("author_id", rsd).cast("double").alias("authors_estimate"))


# DuckDB reference statements.  Tags use the same pattern as the library.
KEYWORDS_SQL = "SELECT DISTINCT lower(name) AS keyword FROM keywords WHERE name IS NOT NULL"

POST_FIELDS_SQL = """
SELECT id, try_cast("date" AS TIMESTAMPTZ) AS posted_at, "user".id AS author_id, rawContent, lang,
  replyCount AS reply_count, likeCount AS like_count, retweetCount AS retweet_count
FROM posts
"""

# Rows sharing a post id merged field by field, each field taking its present value.
DISTINCT_POSTS_SQL = f"""
SELECT id, max(posted_at) AS posted_at, max(author_id) AS author_id, max(rawContent) AS rawContent,
  max(lang) AS lang, max(reply_count) AS reply_count, max(like_count) AS like_count,
  max(retweet_count) AS retweet_count
FROM ({POST_FIELDS_SQL}) GROUP BY id
"""

# A post matches if any of its rows carries the keyword.
MATCHES_SQL = f"""
SELECT k.keyword, p.*
FROM (
  SELECT DISTINCT id, unnest(regexp_extract_all(lower(rawContent), '{TAG_PATTERN}', 1)) AS tag FROM posts
) t JOIN ({KEYWORDS_SQL}) k ON k.keyword = t.tag JOIN ({DISTINCT_POSTS_SQL}) p ON p.id = t.id
"""

ENGAGED_SQL = (
    "posted_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND lang = 'en' "
    "AND reply_count >= 5 AND like_count >= 5 AND retweet_count >= 5"
)


def selection_sql(cap: int = DEFAULT_CAP) -> str:
    """DuckDB statement of the keyword selection with a per-keyword cap."""
    return f"""
SELECT keyword, id, posted_at, author_id, rawContent, lang, reply_count, like_count, retweet_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY posted_at DESC, id DESC) AS rn
  FROM ({MATCHES_SQL}) WHERE {ENGAGED_SQL}
) WHERE rn <= {cap}
"""


SELECT_TOPIC_TWEETS_SQL = selection_sql()

KEYWORD_CATALOGUE_SQL = "SELECT pos, name FROM keywords"

TWEETS_PER_KEYWORD_SQL = f"""
SELECT k.keyword, count(s.id) AS posts
FROM ({KEYWORDS_SQL}) k LEFT JOIN ({SELECT_TOPIC_TWEETS_SQL}) s USING (keyword)
GROUP BY k.keyword
"""

TOPIC_AUTHORS_SQL = """
SELECT DISTINCT replace(string_split(source_file, '/')[-1], '.json', '') AS topic, "user".id AS author_id
FROM posts WHERE "user" IS NOT NULL
"""

ENGAGED_POSTS_DAILY_SQL = f"""
SELECT keyword, CAST(posted_at AS DATE) AS day, count(*) AS posts
FROM ({MATCHES_SQL}) WHERE {ENGAGED_SQL} GROUP BY 1, 2
"""

KEYWORD_COOCCURRENCE_SQL = f"""
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS posts
FROM ({MATCHES_SQL}) a JOIN ({MATCHES_SQL}) b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY 1, 2
"""

TOP_TAGS_SQL = f"""
WITH t AS (
  SELECT DISTINCT id, unnest(regexp_extract_all(lower(rawContent), '{TAG_PATTERN}', 1)) AS tag FROM posts
), u AS (SELECT tag, count(*) AS uses FROM t GROUP BY tag)
SELECT rank, tag, uses FROM (
  SELECT CAST(row_number() OVER (ORDER BY uses DESC, tag ASC) AS INTEGER) AS rank, tag, uses FROM u
) WHERE rank <= 100
"""

TOP_AUTHORS_PER_KEYWORD_SQL = f"""
SELECT keyword, CAST(rank AS INTEGER) AS rank, author_id, posts FROM (
  SELECT keyword, author_id, posts,
    row_number() OVER (PARTITION BY keyword ORDER BY posts DESC, author_id ASC) AS rank
  FROM (SELECT keyword, author_id, count(*) AS posts FROM ({MATCHES_SQL})
        WHERE author_id IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
"""

AUTHOR_ACTIVITY_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_POSTS_SQL}) WHERE author_id IS NOT NULL),
s AS (SELECT author_id, count(*) AS posts, min(posted_at) AS first_post, max(posted_at) AS last_post,
        CAST(sum(like_count) AS BIGINT) AS likes FROM p GROUP BY author_id),
k AS (SELECT author_id, count(DISTINCT keyword) AS keywords FROM ({MATCHES_SQL})
        WHERE author_id IS NOT NULL GROUP BY author_id)
SELECT s.author_id, posts, first_post, last_post, coalesce(keywords, 0), likes
FROM s LEFT JOIN k USING (author_id)
"""

KEYWORD_ENGAGEMENT_SUMMARY_SQL = f"""
SELECT keyword, count(*) AS posts, count(*) FILTER (WHERE {ENGAGED_SQL}) AS engaged,
  CAST(sum(like_count) AS BIGINT) AS likes, CAST(sum(retweet_count) AS BIGINT) AS retweets,
  sum(like_count) / count(*) AS mean_likes
FROM ({MATCHES_SQL}) GROUP BY keyword
"""

NEW_AUTHORS_PER_DAY_SQL = f"""
SELECT keyword, CAST(first_at AS DATE) AS day, count(*) AS new_authors FROM (
  SELECT keyword, author_id, min(posted_at) AS first_at FROM ({MATCHES_SQL})
  WHERE posted_at IS NOT NULL AND author_id IS NOT NULL GROUP BY 1, 2
) GROUP BY 1, 2
"""

LANGUAGE_MIX_PER_KEYWORD_SQL = f"""
SELECT keyword, lang, posts, posts / sum(posts) OVER (PARTITION BY keyword) AS share FROM (
  SELECT keyword, lang, count(*) AS posts FROM ({MATCHES_SQL}) GROUP BY 1, 2
)
"""

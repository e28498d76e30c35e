"""How authors behave over time: posting rhythm, mentions and sudden interest in a keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botscope.functions.tags import TAG_PATTERN, post_tags
from botscope.functions.times import parse_iso_time
from botscope.operators.topics import matched_posts, one_row_per
from botscope.session import use_utc
from botscope.sources.tables import read_table

# '@' and a handle of ASCII letters, digits and underscores, not glued to one of these before it.
MENTION_PATTERN = r"(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)"

# What is usual for a keyword is taken over the week before an hour.
USUAL_HOURS = 168


def posting_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author of two or more posts: how regular the gaps between posts are, and how dense the posting.

    Gaps are taken within each clock hour and between an author's hours, so a very
    busy author is never sorted in one task.  A ``gap_variation`` near 0 is clockwork.
    """
    use_utc(spark)
    rows = read_table(spark, tables_dir, "posts").select(
        "id", F.col("user.id").alias("author_id"), parse_iso_time(F.col("date")).alias("at")
    )
    posts = one_row_per(rows.dropna(), ["id"]).withColumn("hour", F.date_trunc("hour", "at"))
    hours = posts.groupBy("author_id", "hour").agg(
        F.count(F.lit(1)).alias("posts"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    in_hour = Window.partitionBy("author_id", "hour").orderBy("at")
    by_hour = Window.partitionBy("author_id").orderBy("hour")
    steps = posts.select("author_id", "at", F.lag("at").over(in_hour).alias("before")).unionByName(
        hours.select("author_id", F.col("first").alias("at"), F.lag("last").over(by_hour).alias("before"))
    )
    gap = (F.unix_micros("at") - F.unix_micros("before")) / 1e6
    gaps = steps.groupBy("author_id").agg(F.avg(gap).alias("mean_gap_seconds"), F.stddev_pop(gap).alias("_deviation"))
    density = hours.groupBy("author_id").agg(
        F.sum("posts").alias("posts"),
        F.count_distinct(F.hour("hour")).cast("int").alias("active_hours"),
        F.max("posts").alias("busiest_hour_posts"),
    )
    return density.where("posts >= 2").join(gaps, "author_id").select(
        "author_id",
        "posts",
        "mean_gap_seconds",
        F.try_divide("_deviation", "mean_gap_seconds").alias("gap_variation"),
        "active_hours",
        "busiest_hour_posts",
    )


def mention_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted edges from authors to the handles they mention, with the account behind a handle.

    ``mentioned_id`` is NULL when no fetched account, or more than one, has the handle.
    """
    posts = read_table(spark, tables_dir, "posts").where(F.col("user").isNotNull())
    handles = F.transform(F.regexp_extract_all("rawContent", F.lit(MENTION_PATTERN), 1), F.lower)
    mentions = posts.select("id", F.col("user.id").alias("author_id"), F.explode(handles).alias("handle")).distinct()
    edges = mentions.groupBy("author_id", "handle").agg(F.count(F.lit(1)).alias("posts"))
    owners = read_table(spark, tables_dir, "accounts").groupBy(F.lower("username").alias("handle")).agg(
        F.when(F.count(F.lit(1)) == 1, F.max("id")).alias("mentioned_id")
    )
    return edges.join(owners, "handle", "left").select("author_id", "handle", "posts", "mentioned_id")


def keyword_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, authors and usual volume of every hour in which a keyword was posted about, and whether it surged.

    ``usual`` is the mean of the 168 hours before, and a surge exceeds it by more than three
    times the spread that such a count has by chance.  ``surge`` is NULL in a keyword's first
    week.  Many posts by one author (``top_author_posts``) point to a campaign.
    """
    use_utc(spark)
    fields = {"posted_at": parse_iso_time(F.col("date")), "author_id": F.col("user.id"), "text": F.col("rawContent")}
    matches = matched_posts(read_table(spark, tables_dir, "posts"), read_table(spark, tables_dir, "keywords"), fields)
    # Copies may differ in their text; the one that the merged post has decides.
    matches = matches.where(F.col("posted_at").isNotNull() & F.array_contains(post_tags("text"), F.col("keyword")))
    by_author = matches.groupBy("keyword", F.date_trunc("hour", "posted_at").alias("hour_start"), "author_id").agg(
        F.count(F.lit(1)).alias("posts")
    )
    hours = by_author.groupBy("keyword", "hour_start").agg(
        F.sum("posts").alias("posts"),
        F.count("author_id").alias("authors"),
        F.coalesce(F.max(F.when(F.col("author_id").isNotNull(), F.col("posts"))), F.lit(0)).alias("top_author_posts"),
    )
    # One row an hour: a keyword's whole history is small.
    hour = (F.unix_seconds("hour_start") / 3600).cast("bigint")
    by_hour = Window.partitionBy("keyword").orderBy(hour)
    usual = F.coalesce(F.sum("posts").over(by_hour.rangeBetween(-USUAL_HOURS, -1)), F.lit(0)) / USUAL_HOURS
    age = hour - F.min(hour).over(Window.partitionBy("keyword"))
    surge = F.col("posts") - F.col("usual") > 3 * F.sqrt(F.greatest("usual", F.lit(1.0)))
    return hours.withColumns({"usual": usual, "age": age}).select(
        "keyword", "hour_start", "posts", "usual", F.when(F.col("age") >= USUAL_HOURS, surge).alias("surge"), "authors", "top_author_posts"
    )


# DuckDB reference statements.
KEYWORD_SURGES_SQL = f"""
WITH k AS (SELECT DISTINCT lower(name) AS keyword FROM keywords WHERE name IS NOT NULL),
p AS (
  SELECT id, max("user".id) AS author, date_trunc('hour', max(try_cast("date" AS TIMESTAMPTZ))) AS hour,
    regexp_extract_all(lower(max(rawContent)), '{TAG_PATTERN}', 1) AS tags
  FROM posts GROUP BY id
),
m AS (SELECT keyword, hour, author, count(*) AS n FROM p JOIN k ON list_contains(tags, keyword) WHERE hour IS NOT NULL GROUP BY ALL),
h AS (
  SELECT keyword, hour, sum(n) AS posts, count(author) AS authors, coalesce(max(n) FILTER (WHERE author IS NOT NULL), 0) AS top
  FROM m GROUP BY ALL
),
u AS (
  SELECT h.*, (SELECT coalesce(sum(o.posts), 0) / {USUAL_HOURS}.0 FROM h o
    WHERE o.keyword = h.keyword AND o.hour < h.hour AND o.hour >= h.hour - INTERVAL {USUAL_HOURS} HOUR) AS usual,
    (SELECT min(o.hour) FROM h o WHERE o.keyword = h.keyword) AS first
  FROM h
)
SELECT keyword, hour AS hour_start, CAST(posts AS BIGINT) AS posts, usual,
  CASE WHEN hour >= first + INTERVAL {USUAL_HOURS} HOUR THEN posts - usual > 3 * sqrt(greatest(usual, 1)) END AS surge,
  authors, top AS top_author_posts
FROM u
"""

POSTING_RHYTHM_SQL = """
WITH p AS (
  SELECT id, max("user".id) AS author_id, max(try_cast("date" AS TIMESTAMPTZ)) AS t FROM posts
  WHERE "user" IS NOT NULL AND try_cast("date" AS TIMESTAMPTZ) IS NOT NULL GROUP BY id
),
g AS (SELECT *, epoch_us(t) / 1e6 - lag(epoch_us(t) / 1e6) OVER (PARTITION BY author_id ORDER BY t) AS gap FROM p),
h AS (SELECT author_id, max(n) AS busiest FROM (
  SELECT author_id, date_trunc('hour', t) AS hour, count(*) AS n FROM p GROUP BY 1, 2) GROUP BY 1)
SELECT author_id, count(*) AS posts, avg(gap) AS mean_gap_seconds,
  CASE WHEN avg(gap) <> 0 THEN stddev_pop(gap) / avg(gap) END AS gap_variation,
  CAST(count(DISTINCT hour(t)) AS INTEGER) AS active_hours, max(busiest) AS busiest_hour_posts
FROM g JOIN h USING (author_id) GROUP BY author_id HAVING count(*) >= 2
"""

MENTION_NETWORK_SQL = f"""
WITH m AS (
  SELECT DISTINCT id, "user".id AS author_id, lower(unnest(regexp_extract_all(rawContent, '{MENTION_PATTERN}', 1))) AS handle
  FROM posts WHERE "user" IS NOT NULL
),
a AS (SELECT lower(username) AS handle, CASE WHEN count(*) = 1 THEN max(id) END AS mentioned_id FROM accounts GROUP BY 1)
SELECT author_id, handle, count(*) AS posts, any_value(mentioned_id) AS mentioned_id
FROM m LEFT JOIN a USING (handle) GROUP BY author_id, handle
"""

"""Signs of accounts that are not what they seem: joint posting, missing trust and copied handles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botscope.functions.tags import TAG_PATTERN, tag_series
from botscope.functions.times import parse_iso_time
from botscope.operators.graph import connected_components, edge_pairs, mutual_pairs, spread_trust
from botscope.operators.topics import copies_where, one_row_per
from botscope.session import use_utc, written
from botscope.sources.tables import read_table

# Fewer tags in a row are often the same by chance.
MIN_SERIES_TAGS = 3

# Shorter handles are close to many others by chance.
MIN_HANDLE_LENGTH = 5


def coordinated_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of accounts that posted the same series of three or more tags on the same UTC day.

    One row per author of such a post.  Authors of one series are linked through the
    smallest of them, never in pairs, and a widely posted series is split over many tasks.
    """
    use_utc(spark)
    rows = read_table(spark, tables_dir, "posts").select(
        "id", F.col("user.id").alias("account_id"), parse_iso_time(F.col("date")).alias("posted_at"), F.col("rawContent").alias("text")
    )
    tags = tag_series("text")
    posts = one_row_per(copies_where(rows, F.coalesce(F.size(tags) >= MIN_SERIES_TAGS, F.lit(False))), ["id"])
    posts = posts.where((F.size(tags) >= MIN_SERIES_TAGS) & F.col("account_id").isNotNull() & F.col("posted_at").isNotNull())
    # Tags hold no spaces, so series are equal when their joined texts are.
    series = posts.select("account_id", F.to_date("posted_at").alias("day"), F.sha2(F.array_join(tags, " "), 256).alias("series"))
    uses = written(series.groupBy("day", "series", "account_id").agg(F.count(F.lit(1)).alias("posts")), "tag-series")
    shared = uses.groupBy("day", "series").agg(F.min("account_id").alias("first"), F.max("account_id").alias("last"))
    shared = written(shared.where("first < last").drop("last"), "shared-tag-series")
    uses = written(uses.join(shared, ["day", "series"], "left"), "linked-tag-series")
    links = uses.where("first < account_id").select(F.col("first").alias("account_a"), F.col("account_id").alias("account_b"))
    clusters = connected_components(links.distinct())
    sizes = clusters.groupBy("component_id").agg(F.count(F.lit(1)).alias("accounts"))
    accounts = uses.groupBy("account_id").agg(
        F.sum("posts").alias("posts"), F.coalesce(F.sum(F.when(F.col("first").isNotNull(), F.col("posts"))), F.lit(0)).alias("shared_posts")
    )
    return accounts.join(clusters, "account_id", "left").join(sizes, "component_id", "left").select(
        "account_id",
        F.coalesce("component_id", "account_id").alias("cluster_id"),
        F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"),
        "posts",
        "shared_posts",
    )


def account_trust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trust that verified accounts pass on over mutual follows, per link of every account that has any.

    Fakes follow each other but few people follow them back, so little trust reaches them.
    """
    links = mutual_pairs(edge_pairs(read_table(spark, tables_dir, "follows")))
    verified = read_table(spark, tables_dir, "accounts").where("verified")
    return spread_trust(links, verified.select(F.col("id").alias("account_id")))


def _positions(handle: Column, extra: int = 0) -> Column:
    """1 to the length of a handle, or to one place after it."""
    return F.sequence(F.lit(1), F.length(handle) + extra)


def _with_gap(handle: Column, at: Column, skipped: int, gap: str) -> Column:
    """``handle`` with ``skipped`` characters from place ``at`` on replaced by ``gap``."""
    return F.concat(F.substring(handle, F.lit(1), at - 1), F.lit(gap), F.substring(handle, at + skipped, F.length(handle)))


def handle_impersonators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose handle differs from that of a verified account by at most one character.

    Case and underscores do not count.  Handles meet on forms that both sides have only when
    they are that close: the handle itself, or one with an underscore for a character.  The
    few verified accounts give the forms for missing and added characters too.
    """
    handle = F.col("handle")
    accounts = read_table(spark, tables_dir, "accounts").select(
        "id", "username", "verified", F.replace(F.lower("username"), F.lit("_"), F.lit("")).alias("handle")
    )
    accounts = accounts.where(handle.isNotNull())
    verified = accounts.where(F.col("verified") & (F.length(handle) >= MIN_HANDLE_LENGTH))
    others = accounts.where(~F.col("verified"))

    def replaced(h: Column) -> Column:
        return F.when(h != "", F.transform(_positions(h), lambda i: _with_gap(h, i, 1, "_"))).otherwise(F.array().cast("array<string>"))

    added = F.transform(_positions(handle, 1), lambda i: _with_gap(handle, i, 0, "_"))
    missing = F.transform(_positions(handle), lambda i: _with_gap(handle, i, 1, ""))
    near = F.array_distinct(F.concat(F.array(handle), replaced(handle), added, missing))
    imitated = verified.select(handle.alias("imitated"), F.explode(near).alias("form")).distinct()
    imitating = others.select("handle", F.explode(F.concat(F.array(handle), replaced(handle))).alias("form")).distinct()
    pairs = imitating.join(imitated, "form").select("handle", "imitated").distinct()
    target = verified.select(F.col("id").alias("imitated_id"), F.col("username").alias("imitated_username"), handle.alias("imitated"))
    return pairs.join(others, "handle").join(target, "imitated").select(
        F.col("id").alias("account_id"),
        "username",
        "imitated_id",
        "imitated_username",
        (handle != F.col("imitated")).cast("int").alias("edits"),
    )


# DuckDB reference statements.
COORDINATED_ACCOUNTS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT id, max("user".id) AS account_id, CAST(max(try_cast("date" AS TIMESTAMPTZ)) AS DATE) AS day,
    regexp_extract_all(lower(max(rawContent)), '{TAG_PATTERN}', 1) AS tags
  FROM posts GROUP BY id
),
s AS (SELECT * FROM p WHERE account_id IS NOT NULL AND day IS NOT NULL AND len(tags) >= {MIN_SERIES_TAGS}),
links AS (SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM s a JOIN s b USING (day, tags)),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
c AS (SELECT a AS account_id, min(b) AS cluster_id, count(*) AS accounts FROM reach GROUP BY a)
SELECT account_id, any_value(cluster_id) AS cluster_id, any_value(accounts) AS accounts, count(*) AS posts,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM s o WHERE o.day = s.day AND o.tags = s.tags AND o.account_id <> s.account_id)) AS shared_posts
FROM s JOIN c USING (account_id) GROUP BY account_id
"""

HANDLE_IMPERSONATORS_SQL = f"""
WITH h AS (SELECT id, username, verified, replace(lower(username), '_', '') AS handle FROM accounts)
SELECT a.id AS account_id, a.username, v.id AS imitated_id, v.username AS imitated_username,
  CAST(levenshtein(a.handle, v.handle) AS INTEGER) AS edits
FROM h a JOIN h v ON NOT a.verified AND v.verified AND length(v.handle) >= {MIN_HANDLE_LENGTH}
  AND levenshtein(a.handle, v.handle) <= 1
"""

"""Account profile jobs: the current profile per account, handle history and cohorts.

Profiles arrive two ways: fetched from the service (``accounts``) and embedded
in every collected post (the author as seen at post time).  The upsert keeps
the newest snapshot per account; handle reports look at the post-time
snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botscope.functions.times import parse_iso_time
from botscope.session import fresh_path, use_utc
from botscope.sources.snapshots import read_snapshot, write_snapshot
from botscope.sources.tables import read_table

PROFILE_COLUMNS = [
    "id",
    "username",
    "displayname",
    "followers_count",
    "friends_count",
    "statuses_count",
    "verified",
    "as_of",
    "source",
]

# Order of precedence between two snapshots of one account: the later as_of,
# then a fetched profile over a post snapshot, then the larger post id.
_PRECEDENCE = ["as_of", "from_accounts", "post_id"]


def fetched_candidates(accounts: DataFrame) -> DataFrame:
    """Fetched profiles as upsert candidates, as of their fetch time."""
    return accounts.select(
        "id",
        "username",
        "displayname",
        F.col("followersCount").alias("followers_count"),
        F.col("friendsCount").alias("friends_count"),
        F.col("statusesCount").alias("statuses_count"),
        "verified",
        F.col("fetched_at").alias("as_of"),
        F.lit("accounts").alias("source"),
        F.lit(True).alias("from_accounts"),
        F.lit(None).cast("bigint").alias("post_id"),
    )


def post_candidates(posts: DataFrame) -> DataFrame:
    """Post-time author snapshots as upsert candidates, as of the post time."""
    posted_at = parse_iso_time(F.col("date"))
    rows = posts.where(F.col("user").isNotNull() & F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("id"),
        F.col("user.username").alias("username"),
        F.col("user.displayname").alias("displayname"),
        F.col("user.followersCount").alias("followers_count"),
        F.col("user.friendsCount").alias("friends_count"),
        F.col("user.statusesCount").alias("statuses_count"),
        F.col("user.verified").alias("verified"),
        posted_at.alias("as_of"),
        F.lit("posts").alias("source"),
        F.lit(False).alias("from_accounts"),
        F.col("id").alias("post_id"),
    )
    return rows.where(F.col("as_of").isNotNull())


def newest_profiles(candidates: DataFrame) -> DataFrame:
    """One profile per account id: the candidate that takes precedence.

    The winner is the maximum of a struct led by the precedence keys, an
    aggregate Spark combines on each map task, so an account with a very large
    number of snapshots never collects them in one place.  The result keeps the
    precedence keys, so merging it again with new candidates, in any order or
    batches, gives the same table.
    """
    rest = [c for c in candidates.columns if c not in _PRECEDENCE and c != "id"]
    best = candidates.groupBy("id").agg(F.max(F.struct(*_PRECEDENCE, *rest)).alias("_best"))
    return best.select("id", "_best.*").select("id", *[c for c in candidates.columns if c != "id"])


def merge_profiles(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Merge new candidates into a stored profile table by account id."""
    both = candidates if current is None else current.select(*candidates.columns).unionByName(candidates)
    return newest_profiles(both)


def upsert_account_profiles(
    spark: SparkSession, tables_dir: str, current: str | None = None, dst: str | None = None
) -> DataFrame:
    """Merge fetched profiles and post-time authors into the stored profile table.

    ``current`` is the stored table to merge into (none on the first run); the
    merged table is written to ``dst``, a new location, and returned.
    """
    use_utc(spark)
    dst = dst or fresh_path(spark, "profiles")
    candidates = fetched_candidates(read_table(spark, tables_dir, "accounts")).unionByName(
        post_candidates(read_table(spark, tables_dir, "posts"))
    )
    stored = read_snapshot(spark, current) if current else None
    write_snapshot(merge_profiles(stored, candidates), dst, source=current)
    return read_snapshot(spark, dst).select(*PROFILE_COLUMNS)


def handle_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of an author's handle between consecutive post-time observations."""
    use_utc(spark)
    posts = read_table(spark, tables_dir, "posts").where(F.col("user").isNotNull())
    obs = (
        posts.select(
            F.col("user.id").alias("author_id"),
            parse_iso_time(F.col("date")).alias("posted_at"),
            F.col("user.username").alias("username"),
        )
        .where(F.col("posted_at").isNotNull())
        .distinct()
    )
    # Days are compared within, then each day's first observation with the last one before that day.
    obs = obs.withColumn("day", F.to_date("posted_at"))
    within_day = Window.partitionBy("author_id", "day").orderBy("posted_at", "username")
    now = F.struct("posted_at", "username")
    steps = obs.select("author_id", now.alias("now"), F.lag(now).over(within_day).alias("before"))
    days = obs.groupBy("author_id", "day").agg(F.min(now).alias("now"), F.max(now).alias("last"))
    by_day = Window.partitionBy("author_id").orderBy("day")
    steps = steps.unionByName(days.select("author_id", "now", F.lag("last").over(by_day).alias("before")))
    changed = steps.where(F.col("before").isNotNull() & ~F.col("before.username").eqNullSafe(F.col("now.username")))
    return changed.select(
        "author_id",
        F.col("now.posted_at").alias("changed_at"),
        F.col("before.username").alias("old_username"),
        F.col("now.username").alias("new_username"),
    )


def screen_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased handles held by two or more account ids, with the ids ascending."""
    accounts = read_table(spark, tables_dir, "accounts").select("username", "id")
    authors = read_table(spark, tables_dir, "posts").select(F.col("user.username").alias("username"), F.col("user.id").alias("id"))
    pairs = (
        accounts.unionByName(authors)
        .where(F.col("username").isNotNull() & F.col("id").isNotNull())
        .select(F.lower("username").alias("handle"), "id")
        .distinct()
    )
    per_handle = pairs.groupBy("handle").agg(F.count(F.lit(1)).alias("ids"), F.array_sort(F.collect_list("id")).alias("id_list"))
    return per_handle.where(F.col("ids") >= 2)


def creation_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched accounts per UTC creation month, with default-profile and verified counts."""
    use_utc(spark)
    accounts = read_table(spark, tables_dir, "accounts")
    month = F.to_date(F.date_trunc("month", parse_iso_time(F.col("created"))))
    return accounts.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("profileImageUrl").isNull()).alias("default_profiles"),
        F.count_if(F.col("verified")).alias("verified"),
    )


# DuckDB reference statements.
UPSERT_ACCOUNT_PROFILES_SQL = """
WITH c AS (
  SELECT id, username, displayname, followersCount AS followers_count, friendsCount AS friends_count,
    statusesCount AS statuses_count, verified, fetched_at AS as_of, 'accounts' AS source, 1 AS pri, NULL::BIGINT AS post_id
  FROM accounts
  UNION ALL
  SELECT "user".id, "user".username, "user".displayname, "user".followersCount, "user".friendsCount,
    "user".statusesCount, "user".verified, try_cast("date" AS TIMESTAMPTZ), 'posts', 0, id
  FROM posts WHERE "user" IS NOT NULL AND "user".id IS NOT NULL AND try_cast("date" AS TIMESTAMPTZ) IS NOT NULL
)
SELECT id, username, displayname, followers_count, friends_count, statuses_count, verified, as_of, source FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY as_of DESC, pri DESC, post_id DESC NULLS LAST,
    username DESC NULLS LAST, displayname DESC NULLS LAST, followers_count DESC NULLS LAST,
    friends_count DESC NULLS LAST, statuses_count DESC NULLS LAST, verified DESC NULLS LAST) AS rn
  FROM c
) WHERE rn = 1
"""

HANDLE_CHANGES_SQL = """
WITH o AS (
  SELECT DISTINCT "user".id AS author_id, try_cast("date" AS TIMESTAMPTZ) AS posted_at, "user".username AS username
  FROM posts WHERE "user" IS NOT NULL AND try_cast("date" AS TIMESTAMPTZ) IS NOT NULL
), l AS (
  SELECT *, lag(username) OVER w AS old_username, row_number() OVER w AS n
  FROM o WINDOW w AS (PARTITION BY author_id ORDER BY posted_at, username NULLS FIRST)
)
SELECT author_id, posted_at AS changed_at, old_username, username AS new_username
FROM l WHERE n > 1 AND old_username IS DISTINCT FROM username
"""

SCREEN_NAME_COLLISIONS_SQL = """
WITH p AS (
  SELECT DISTINCT lower(username) AS handle, id FROM (
    SELECT username, id FROM accounts UNION ALL SELECT "user".username, "user".id FROM posts
  ) WHERE username IS NOT NULL AND id IS NOT NULL
)
SELECT handle, count(*) AS ids, list_sort(list(id)) AS id_list FROM p GROUP BY handle HAVING count(*) >= 2
"""

CREATION_COHORTS_SQL = """
SELECT CAST(date_trunc('month', try_cast(created AS TIMESTAMPTZ)) AS DATE) AS month, count(*) AS accounts,
  count(*) FILTER (WHERE profileImageUrl IS NULL) AS default_profiles,
  count(*) FILTER (WHERE verified) AS verified
FROM accounts GROUP BY 1
"""

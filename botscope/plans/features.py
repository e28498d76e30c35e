"""Feature jobs: collected posts and fetched profiles to the 22-column feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botscope.operators.features import (
    account_features,
    collected_features,
    filter_known_age,
    from_fetched_profiles,
)
from botscope.session import fresh_path, use_utc
from botscope.sources.dumps import dump_files, file_posts, read_tweet_dumps, unreadable
from botscope.sources.snapshots import read_snapshot, refuse_own_source, write_snapshot
from botscope.sources.tables import read_table, table_path


def posts_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature observations of post authors, one row per distinct observation (lazy)."""
    use_utc(spark)
    return collected_features(read_table(spark, tables_dir, "posts"))


def build_features(
    spark: SparkSession, source: str, dst: str, layout: str = "parquet", quarantine: str | None = None
) -> DataFrame:
    """Turn collected posts at ``source`` into the feature table at ``dst``.

    ``layout`` is 'parquet' for a landed-post table, 'dumps' for a folder of
    JSON-array dump files or 'lines' for JSON Lines dumps; dumps are read with
    the declared post schema, never inferred.  Dump files that are not whole JSON
    arrays give no rows; their paths go to ``quarantine``.  The table at ``dst`` is
    replaced, and a ``dst`` equal to ``source`` is refused.  Returns the written table.
    """
    use_utc(spark)
    refuse_own_source(dst, source)
    if layout == "parquet":
        posts = read_snapshot(spark, source)
    elif layout == "lines":
        posts = read_tweet_dumps(spark, source, lines=True)
    else:
        elements = dump_files(spark, source)
        posts = file_posts(elements)
        write_snapshot(unreadable(elements), quarantine or fresh_path(spark, "unreadable-files"))
    write_snapshot(collected_features(posts), dst, source=source)
    return read_snapshot(spark, dst)


def build_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feature job over the ``posts`` table into fresh shared storage."""
    dst = fresh_path(spark, "features")
    return build_features(spark, table_path(tables_dir, "posts"), dst)


def profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22 feature columns of every fetched profile with a known age, observed at fetch time."""
    use_utc(spark)
    accounts = read_table(spark, tables_dir, "accounts")
    return filter_known_age(account_features(from_fetched_profiles(accounts)))


# DuckDB select list of the 22 features over a relation ``aged`` holding the
# canonical observation columns plus ``user_age``.
FEATURE_SELECT_SQL = """
  id, screen_name, user_age,
  statuses_count, followers_count, friends_count, favourites_count, listed_count,
  default_profile, profile_use_background_image, verified,
  CAST(statuses_count AS DOUBLE) / NULLIF(CAST(user_age AS DOUBLE), 0) AS tweet_freq,
  CAST(followers_count AS DOUBLE) / NULLIF(CAST(user_age AS DOUBLE), 0) AS followers_growth_rate,
  CAST(friends_count AS DOUBLE) / NULLIF(CAST(user_age AS DOUBLE), 0) AS friends_growth_rate,
  CAST(favourites_count AS DOUBLE) / NULLIF(CAST(user_age AS DOUBLE), 0) AS favourites_growth_rate,
  CAST(listed_count AS DOUBLE) / NULLIF(CAST(user_age AS DOUBLE), 0) AS listed_growth_rate,
  CAST(followers_count AS DOUBLE) / CAST(greatest(coalesce(friends_count, 1), 1) AS DOUBLE) AS followers_friends_ratio,
  CAST(length(screen_name) AS INTEGER) AS screen_name_length,
  CAST(length(regexp_replace(screen_name, '[^0-9]', '', 'g')) AS INTEGER) AS num_digits_in_screen_name,
  CAST(coalesce(length(name), 0) AS INTEGER) AS name_length,
  CAST(coalesce(length(regexp_replace(name, '[^0-9]', '', 'g')), 0) AS INTEGER) AS num_digits_in_name,
  CAST(coalesce(length(description), 0) AS INTEGER) AS description_length
"""

# DuckDB expression of the float32 age in hours, from ``created_at`` to ``observed_at``.
AGE_SQL = "CAST((floor(epoch(observed_at)) - floor(epoch(created_at))) / 3600 AS FLOAT)"

# DuckDB statement of the collected post observations over the view ``posts``.
POST_OBSERVATIONS_SQL = """
SELECT
  "user".id_str AS id,
  "user".username AS screen_name,
  "user".displayname AS name,
  "user".rawDescription AS description,
  try_cast("user".created AS TIMESTAMPTZ) AS created_at,
  try_cast("date" AS TIMESTAMPTZ) AS observed_at,
  "user".statusesCount AS statuses_count,
  "user".followersCount AS followers_count,
  "user".friendsCount AS friends_count,
  "user".favouritesCount AS favourites_count,
  "user".listedCount AS listed_count,
  "user".profileImageUrl IS NULL AS default_profile,
  "user".profileBannerUrl IS NOT NULL AS profile_use_background_image,
  "user".verified AS verified
FROM posts
WHERE "user" IS NOT NULL
"""

# DuckDB statement of the collected feature table over the view ``posts``.
COLLECTED_FEATURES_SQL = f"""
WITH obs AS ({POST_OBSERVATIONS_SQL}),
aged AS (SELECT *, {AGE_SQL} AS user_age FROM obs)
SELECT DISTINCT {FEATURE_SELECT_SQL}
FROM aged
WHERE user_age IS NOT NULL
"""

# DuckDB statement of profile features over the view ``accounts``.
PROFILE_FEATURES_SQL = f"""
WITH obs AS (
  SELECT
    id_str AS id, username AS screen_name, displayname AS name, rawDescription AS description,
    try_cast(created AS TIMESTAMPTZ) AS created_at, fetched_at AS observed_at,
    statusesCount AS statuses_count, followersCount AS followers_count, friendsCount AS friends_count,
    favouritesCount AS favourites_count, listedCount AS listed_count,
    profileImageUrl IS NULL AS default_profile, profileBannerUrl IS NOT NULL AS profile_use_background_image,
    verified
  FROM accounts
),
aged AS (SELECT *, {AGE_SQL} AS user_age FROM obs)
SELECT {FEATURE_SELECT_SQL}
FROM aged
WHERE user_age IS NOT NULL
"""

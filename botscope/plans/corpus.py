"""Corpus jobs: labelled account sets to train and test feature tables, and their reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botscope.operators.corpus import FLAT_DATASET, TEST_DATASETS, corpus_rows, labelled_observations
from botscope.operators.features import filter_known_age
from botscope.plans.features import AGE_SQL, FEATURE_SELECT_SQL
from botscope.session import fresh_path, use_utc
from botscope.sources.labelled import read_labelled_sets
from botscope.sources.snapshots import read_snapshot, write_snapshot
from botscope.sources.tables import read_table

log = logging.getLogger(__name__)

SPLITS = ("train", "test")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    obs = labelled_observations(
        *(read_table(spark, tables_dir, name) for name in ("csv_accounts", "csv_posts", "flat_profiles", "nested_profiles", "bot_labels"))
    )
    return corpus_rows(obs)


def labelled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test rows: features, bot label, dataset and split (lazy, unknown ages dropped)."""
    return filter_known_age(_labelled(spark, tables_dir))


def build_training_corpus(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Write the corpus once, partitioned into ``split=train`` and ``split=test`` tables.

    One pass over the inputs produces both tables; readers of one split prune
    the other's files.  Returns the written corpus.
    """
    return _write_corpus(labelled_corpus(spark, tables_dir), dst)


def _write_corpus(corpus: DataFrame, dst: str | None) -> DataFrame:
    spark = corpus.sparkSession
    dst = dst or fresh_path(spark, "corpus")
    write_snapshot(corpus, dst, partition_by=["split"])
    columns = [f for f in corpus.schema.fields if f.name != "split"] + [corpus.schema["split"]]
    stored = read_snapshot(spark, dst, StructType(columns))
    for row in split_row_counts_of(stored).collect():
        log.info("%s rows: %d, bots: %d", row.split, row.rows, row.bots)
    return stored


def corpus_from_raw_files(
    spark: SparkSession,
    csv_sets: dict[str, str],
    flat_sets: dict[str, str],
    nested_sets: dict[str, str],
    dst: str | None = None,
) -> DataFrame:
    """Write the corpus from the datasets' own CSV, JSON and TSV files, as :func:`build_training_corpus` does.

    Each argument maps dataset names to folders, laid out as
    :func:`botscope.sources.labelled.read_labelled_sets` describes.
    """
    use_utc(spark)
    observations = labelled_observations(**read_labelled_sets(spark, csv_sets, flat_sets, nested_sets))
    return _write_corpus(filter_known_age(corpus_rows(observations)), dst)


def split_row_counts_of(corpus: DataFrame) -> DataFrame:
    counts = corpus.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("bot") == 1.0).alias("bots")
    )
    splits = corpus.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    return splits.join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("bots", F.lit(0)).alias("bots")
    )


def split_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and bot rows of the training and the test split (both always listed)."""
    return split_row_counts_of(labelled_corpus(spark, tables_dir))


def corpus_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: source rows, rows after the post or label join, corpus rows, NULL labels."""
    use_utc(spark)
    source = (
        read_table(spark, tables_dir, "csv_accounts").select("dataset")
        .unionByName(read_table(spark, tables_dir, "flat_profiles").select(F.lit(FLAT_DATASET).alias("dataset")))
        .unionByName(read_table(spark, tables_dir, "nested_profiles").select("dataset"))
        .groupBy("dataset").agg(F.count(F.lit(1)).alias("source_rows"))
    )
    joined = _labelled(spark, tables_dir).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(F.col("user_age").isNotNull()).alias("corpus_rows"),
        F.count_if(F.col("user_age").isNotNull() & F.col("bot").isNull()).alias("null_labels"),
    )
    out = source.join(joined, "dataset", "left")
    return out.select(
        "dataset",
        "source_rows",
        F.coalesce("joined_rows", F.lit(0)).alias("joined_rows"),
        F.coalesce("corpus_rows", F.lit(0)).alias("corpus_rows"),
        F.coalesce("null_labels", F.lit(0)).alias("null_labels"),
    )


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with at least one 'bot' and one other non-NULL label row in a dataset."""
    labels = read_table(spark, tables_dir, "bot_labels")
    groups = labels.groupBy("dataset", "id").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.count_if(F.col("label") == "bot").alias("bot_rows"),
        F.count_if(F.col("label") != "bot").alias("human_rows"),
    )
    return groups.where((F.col("bot_rows") > 0) & (F.col("human_rows") > 0))


def train_test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with rows in both splits, and the datasets they come from in each."""
    corpus = labelled_corpus(spark, tables_dir)
    per_id = corpus.groupBy("id").agg(
        F.array_sort(F.collect_set(F.when(F.col("split") == "train", F.col("dataset")))).alias("train_datasets"),
        F.array_sort(F.collect_set(F.when(F.col("split") == "test", F.col("dataset")))).alias("test_datasets"),
    )
    return per_id.where((F.size("train_datasets") > 0) & (F.size("test_datasets") > 0))


def dataset_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and split: rows, bot rows and means of three telling features."""
    corpus = labelled_corpus(spark, tables_dir)
    return corpus.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bot") == 1.0).alias("bots"),
        F.avg("tweet_freq").alias("mean_tweet_freq"),
        F.avg("followers_friends_ratio").alias("mean_followers_friends_ratio"),
        F.avg("description_length").cast("double").alias("mean_description_length"),
    )


_TEST_LIST_SQL = ", ".join(f"'{d}'" for d in TEST_DATASETS)

# DuckDB count cell: trimmed integer text with an optional '.0', else NULL.
_COUNT = "CASE WHEN regexp_full_match(trim(a.{c}), '-?[0-9]+(\\.0)?') THEN TRY_CAST(regexp_replace(trim(a.{c}), '\\.0$', '') AS BIGINT) END AS {c}"
_FLAG = "coalesce(trim(a.{c}) <> '', false) AS {c}"
_CSV_CELLS = ",\n    ".join(
    [_COUNT.format(c=c) for c in ("statuses_count", "followers_count", "friends_count", "favourites_count", "listed_count")]
    + [_FLAG.format(c=c) for c in ("default_profile", "profile_use_background_image", "verified")]
)

# DuckDB statement of every labelled observation (before the age filter).
LABELLED_OBSERVATIONS_SQL = f"""
SELECT trim(a.id) AS id, trim(a.screen_name) AS screen_name, trim(a.name) AS name, trim(a.description) AS description,
    try_strptime(substr(trim(a.created_at), 5), '%b %d %H:%M:%S %z %Y') AS created_at,
    try_strptime(substr(trim(p.created_at), 5), '%b %d %H:%M:%S %z %Y') AS observed_at,
    {_CSV_CELLS},
    a.dataset, 1.0::DOUBLE AS bot
FROM csv_accounts a JOIN csv_posts p ON trim(p.user_id) = trim(a.id) AND p.dataset = a.dataset
WHERE a.dataset = 'fake_followers'
UNION ALL
SELECT trim(a.id), trim(a.screen_name), trim(a.name), trim(a.description),
    try_strptime(trim(a."timestamp"), '%Y-%m-%d %H:%M:%S'),
    try_strptime(trim(a.crawled_at), '%Y-%m-%d %H:%M:%S'),
    {_CSV_CELLS},
    a.dataset, CASE WHEN a.dataset = 'genuine_accounts' THEN 0.0 ELSE 1.0 END::DOUBLE
FROM csv_accounts a
WHERE a.dataset <> 'fake_followers'
UNION ALL
SELECT CAST(f.user_id AS VARCHAR), f.screen_name, f.name, f.description,
    try_strptime(substr(trim(f.user_created_at), 5), '%b %d %H:%M:%S %Y'),
    try_strptime(substr(trim(f.probe_timestamp), 5), '%b %d %H:%M:%S %Y'),
    f.statuses_count, f.followers_count, f.friends_count, f.favourites_count, f.listed_count,
    f.default_profile, f.profile_use_background_image, f.verified,
    'midterm-2018', CAST(l.label = 'bot' AS DOUBLE)
FROM flat_profiles f JOIN bot_labels l ON l.dataset = 'midterm-2018' AND l.id = CAST(f.user_id AS VARCHAR)
UNION ALL
SELECT n."user".id_str, n."user".screen_name, n."user"."name", n."user".description,
    try_strptime(substr(trim(n."user".created_at), 5), '%b %d %H:%M:%S %z %Y'),
    try_strptime(substr(trim(n.created_at), 5), '%b %d %H:%M:%S %z %Y'),
    n."user".statuses_count, n."user".followers_count, n."user".friends_count,
    n."user".favourites_count, n."user".listed_count,
    n."user".default_profile, n."user".profile_use_background_image, n."user".verified,
    n.dataset, CAST(l.label = 'bot' AS DOUBLE)
FROM nested_profiles n JOIN bot_labels l ON l.dataset = n.dataset AND l.id = n."user".id_str
"""

# DuckDB statement of all labelled rows with features, unknown ages kept.
LABELLED_ROWS_SQL = f"""
WITH obs AS ({LABELLED_OBSERVATIONS_SQL}),
aged AS (SELECT *, {AGE_SQL} AS user_age FROM obs)
SELECT {FEATURE_SELECT_SQL}, bot, dataset,
  CASE WHEN dataset IN ({_TEST_LIST_SQL}) THEN 'test' ELSE 'train' END AS split
FROM aged
"""

# DuckDB statement of the training corpus (both splits).
TRAINING_CORPUS_SQL = f"SELECT * FROM ({LABELLED_ROWS_SQL}) WHERE user_age IS NOT NULL"

# DuckDB statement of rows and bot rows per split.
SPLIT_ROW_COUNTS_SQL = f"""
SELECT s.split, coalesce(c.rows, 0) AS rows, coalesce(c.bots, 0) AS bots
FROM (VALUES ('train'), ('test')) s(split)
LEFT JOIN (
  SELECT split, count(*) AS rows, count(*) FILTER (WHERE bot = 1.0) AS bots
  FROM ({TRAINING_CORPUS_SQL}) GROUP BY split
) c USING (split)
"""

# DuckDB statement of the per-dataset survival report.
CORPUS_QUALITY_REPORT_SQL = f"""
WITH src AS (
  SELECT dataset, count(*) AS source_rows FROM (
    SELECT dataset FROM csv_accounts
    UNION ALL SELECT 'midterm-2018' FROM flat_profiles
    UNION ALL SELECT dataset FROM nested_profiles
  ) GROUP BY dataset
),
j AS (
  SELECT dataset, count(*) AS joined_rows,
    count(*) FILTER (WHERE user_age IS NOT NULL) AS corpus_rows,
    count(*) FILTER (WHERE user_age IS NOT NULL AND bot IS NULL) AS null_labels
  FROM ({LABELLED_ROWS_SQL}) GROUP BY dataset
)
SELECT src.dataset, source_rows, coalesce(joined_rows, 0), coalesce(corpus_rows, 0), coalesce(null_labels, 0)
FROM src LEFT JOIN j USING (dataset)
"""

# DuckDB statement of conflicting label groups.
LABEL_CONFLICTS_SQL = """
SELECT dataset, id, count(*) AS label_rows,
  count(*) FILTER (WHERE label = 'bot') AS bot_rows,
  count(*) FILTER (WHERE label <> 'bot') AS human_rows
FROM bot_labels
GROUP BY dataset, id
HAVING count(*) FILTER (WHERE label = 'bot') > 0 AND count(*) FILTER (WHERE label <> 'bot') > 0
"""

# DuckDB statement of ids present in both splits.
TRAIN_TEST_OVERLAP_SQL = f"""
SELECT id,
  list_sort(list_distinct(list(dataset) FILTER (WHERE split = 'train'))) AS train_datasets,
  list_sort(list_distinct(list(dataset) FILTER (WHERE split = 'test'))) AS test_datasets
FROM ({TRAINING_CORPUS_SQL})
GROUP BY id
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
"""

# DuckDB statement of the per-dataset feature summary.
DATASET_FEATURE_SUMMARY_SQL = f"""
SELECT dataset, split, count(*) AS rows, count(*) FILTER (WHERE bot = 1.0) AS bots,
  avg(tweet_freq) AS mean_tweet_freq,
  avg(followers_friends_ratio) AS mean_followers_friends_ratio,
  avg(description_length) AS mean_description_length
FROM ({TRAINING_CORPUS_SQL})
GROUP BY dataset, split
"""

"""Labelled corpus: adapt each labelled layout, attach labels, split by whole dataset.

Rows are never deduplicated: an account labelled twice, or a CSV account with
many posts, contributes one training row per match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botscope.operators.features import (
    account_features,
    from_csv_accounts,
    from_flat_profiles,
    from_nested_profiles,
)
from botscope.schemas import FEATURE_COLUMNS

# Datasets held out for testing; every other dataset trains.  The split is by
# whole dataset, never a random sample of rows.
TEST_DATASETS = ("midterm-2018", "botwiki-2019", "verified-2019", "mixed-2017", "retweet-bots-2019")

# CSV sets whose observations come from their posts (one row per post).
POST_OBSERVED_CSV_SETS = ("fake_followers",)

# The only CSV set of human accounts; every other CSV set is all bots.
HUMAN_CSV_SETS = ("genuine_accounts",)

# Dataset name of the flat profile layout.
FLAT_DATASET = "midterm-2018"

CORPUS_COLUMNS = FEATURE_COLUMNS + ["bot", "dataset", "split"]


def label_encode(label: Column | str) -> Column:
    """1.0 when the label is exactly 'bot', NULL when NULL, else 0.0 ('Bot' is human)."""
    c = F.col(label) if isinstance(label, str) else label
    return (c == F.lit("bot")).cast("double")


def label_constant(is_bot: Column) -> Column:
    """Label a whole dataset: 1.0 for bots, 0.0 for humans."""
    return F.when(is_bot, F.lit(1.0)).otherwise(F.lit(0.0))


def split_of(dataset: Column | str, test_datasets: Iterable[str] = TEST_DATASETS) -> Column:
    """'test' for held-out datasets, 'train' for the rest."""
    c = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.when(c.isin(list(test_datasets)), F.lit("test")).otherwise(F.lit("train"))


def csv_observations(csv_accounts: DataFrame, csv_posts: DataFrame) -> DataFrame:
    """CSV observations with dataset and a constant per-set label."""
    in_post_sets = F.col("dataset").isin(list(POST_OBSERVED_CSV_SETS))
    by_post = from_csv_accounts(csv_accounts.where(in_post_sets), csv_posts.where(in_post_sets), keep=["dataset"])
    by_profile = from_csv_accounts(csv_accounts.where(~in_post_sets), keep=["dataset"])
    obs = by_post.unionByName(by_profile)
    return obs.withColumn("bot", label_constant(~F.col("dataset").isin(list(HUMAN_CSV_SETS))))


def join_labels(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on dataset and exact id text; unlabelled rows drop, repeated labels multiply."""
    lab = labels.select(
        F.col("dataset").alias("_label_dataset"), F.col("id").alias("_label_id"), F.col("label")
    )
    joined = observations.join(
        lab,
        (observations["dataset"] == lab["_label_dataset"]) & (observations["id"] == lab["_label_id"]),
        "inner",
    )
    return joined.drop("_label_dataset", "_label_id").withColumn("bot", label_encode("label")).drop("label")


def flat_observations(flat_profiles: DataFrame, labels: DataFrame, dataset: str = FLAT_DATASET) -> DataFrame:
    """Flat profiles of one dataset with their labels (profile id compared as text)."""
    obs = from_flat_profiles(flat_profiles).withColumn("dataset", F.lit(dataset))
    return join_labels(obs, labels.where(F.col("dataset") == F.lit(dataset)))


def nested_observations(nested_profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Nested profiles with their labels, matched within each dataset."""
    return join_labels(from_nested_profiles(nested_profiles, keep=["dataset"]), labels)


def labelled_observations(
    csv_accounts: DataFrame,
    csv_posts: DataFrame,
    flat_profiles: DataFrame,
    nested_profiles: DataFrame,
    bot_labels: DataFrame,
) -> DataFrame:
    """Every labelled observation of the three layouts, before any age filter."""
    return (
        csv_observations(csv_accounts, csv_posts)
        .unionByName(flat_observations(flat_profiles, bot_labels))
        .unionByName(nested_observations(nested_profiles, bot_labels))
    )


def corpus_rows(observations: DataFrame, test_datasets: Iterable[str] = TEST_DATASETS) -> DataFrame:
    """Features, label, dataset and split of labelled observations (unknown ages kept)."""
    feats = account_features(observations, keep=["bot", "dataset"])
    return feats.withColumn("split", split_of("dataset", test_datasets))

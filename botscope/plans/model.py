"""Model jobs: train and evaluate the bot classifier, score feature tables, and report.

The forest is fitted on the training split of the labelled corpus.  Every scoring
job and report takes ``model_path``, the folder of a stored model, and then fits
nothing; without it the job fits a new model on the corpus as it is now.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botscope.operators.features import account_features, collected_features, filter_known_age, from_collected_posts
from botscope.operators.graph import account_relation, cap_relation, seeds_of, with_profile
from botscope.operators.metrics import binary_metrics, confusion, curve_areas, probability_calibration as calibration
from botscope.operators.metrics import threshold_sweep as sweep
from botscope.operators.model import (
    LABEL,
    feature_importances as importances,
    load_model,
    prediction_rows,
    save_model,
    score_accounts,
    train_forest,
    usable_for_fitting,
)
from botscope.operators.topics import DEFAULT_CAP, matched_posts, one_row_per, select_topic_posts
from botscope.plans.corpus import build_training_corpus, labelled_corpus
from botscope.plans.features import build_features, profile_features
from botscope.plans.topics import topic_selection
from botscope.schemas import NUMERIC_FEATURES
from botscope.session import fresh_path, use_utc, written
from botscope.sources.snapshots import read_snapshot, write_snapshot
from botscope.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Relative rank accuracy of the approximate quantile sketches (1 / accuracy).
QUANTILE_ACCURACY = 1_000
FEATURE_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


@dataclass
class TrainingRun:
    """What one fit saw: the stored model, its inputs and the held-out metrics."""

    model_path: str
    train_rows: int
    test_rows: int
    dropped_train_rows: int
    metrics: DataFrame


def labelled_test_rows(corpus: DataFrame) -> DataFrame:
    """Held-out rows with a label; every one is scored, NULL features included."""
    return corpus.where((F.col("split") == "test") & F.col(LABEL).isNotNull())


def scored_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``bot_probability`` and ``prediction`` appended (vector columns dropped)."""
    return score_accounts(model, rows).drop("features", "rawPrediction", "probability")


def fit_and_evaluate(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> TrainingRun:
    """Write the corpus, fit the forest on usable training rows, store it, and evaluate.

    Training rows with a NULL feature or label are dropped and counted; every
    labelled test row is scored.  The model is saved to ``model_path`` (a fresh
    shared location when not given).
    """
    use_utc(spark)
    corpus = build_training_corpus(spark, tables_dir)
    train = corpus.where(F.col("split") == "train")
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(usable_for_fitting(train)).alias("usable")).first()
    test = labelled_test_rows(corpus)
    test_rows = test.count()
    log.info("training rows %d (%d dropped as unusable), test rows %d", counts.usable, counts.n - counts.usable, test_rows)
    model = train_forest(train)
    path = model_path or fresh_path(spark, "model")
    save_model(model, path)
    scored = written(scored_rows(model, test).select(LABEL, "bot_probability", "prediction"), "test-scores")
    metrics = binary_metrics(scored, score="bot_probability", label=LABEL)
    return TrainingRun(path, counts.n, test_rows, counts.n - counts.usable, metrics)


def model_for(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> PipelineModel:
    """The model stored at ``model_path``, or a new one fitted on the corpus in ``tables_dir``."""
    if model_path:
        return load_model(model_path)
    return train_forest(build_training_corpus(spark, tables_dir).where(F.col("split") == "train"))


def _test_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out rows scored with the stored model, or with one fitted on the same copy of the corpus."""
    if model_path:
        return scored_rows(load_model(model_path), labelled_test_rows(labelled_corpus(spark, tables_dir)))
    corpus = build_training_corpus(spark, tables_dir)
    return scored_rows(train_forest(corpus.where(F.col("split") == "train")), labelled_test_rows(corpus))


def train_and_evaluate(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit on the training corpus, store the model (at ``model_path`` when given), report seven metrics."""
    return fit_and_evaluate(spark, tables_dir, model_path).metrics


def train_on_all_labels(spark: SparkSession, tables_dir: str, model_path: str) -> None:
    """Fit the forest on every labelled row, held-out datasets included, and store it at ``model_path``.

    For a model that is to be used rather than measured: no labelled row is left to test it on.
    """
    save_model(train_forest(build_training_corpus(spark, tables_dir)), model_path)


def leave_out_each_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each labelled dataset adds to the model: one forest without it, tested on held-out rows and on it.

    Row 'none' is the forest fitted on all training datasets.  There is one fit per
    dataset, so the loop is as long as the list of labelled sets.  ``test_auc`` is
    NULL when the held-out rows have one class.
    """
    use_utc(spark)
    corpus = build_training_corpus(spark, tables_dir)
    train = corpus.where(F.col("split") == "train")
    usable = train.where(usable_for_fitting(train))
    sizes = {r.dataset: r["count"] for r in usable.groupBy("dataset").count().collect()}
    test = labelled_test_rows(corpus)
    scores = []
    for left_out in [None, *sorted(sizes)]:
        model = train_forest(train if left_out is None else train.where(F.col("dataset") != left_out))
        own = usable.where(F.col("dataset") == left_out)
        for role, rows in (("test", test), ("own", own)) if left_out else (("test", test),):
            scored = scored_rows(model, rows).select(LABEL, "bot_probability", "prediction")
            scores.append(scored.withColumns({"left_out": F.lit(left_out or "none"), "role": F.lit(role)}))
    scored = written(reduce(DataFrame.unionByName, scores), "left-out-scores")
    areas = curve_areas(scored.where("role = 'test'"), ["left_out"], score="bot_probability", label=LABEL)
    accuracy = scored.where("role = 'own'").groupBy("left_out").agg(
        F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("left_out_accuracy")
    )
    total = sum(sizes.values())
    fitted = spark.createDataFrame(
        [("none", total), *((d, total - n) for d, n in sizes.items())], "left_out string, train_rows bigint"
    )
    return fitted.join(areas, "left_out", "left").join(accuracy, "left_out", "left").select(
        "left_out", "train_rows", F.col("areaUnderROC").alias("test_auc"), "left_out_accuracy"
    )


def confusion_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out rows per (true label, predicted label)."""
    c = confusion(_test_scores(spark, tables_dir, model_path), label=LABEL)
    return c.select(F.col("label").alias("bot"), "prediction", "rows")


def per_dataset_evaluation(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The seven metrics for each held-out dataset, in one pass."""
    return binary_metrics(_test_scores(spark, tables_dir, model_path), keys=["dataset"], score="bot_probability", label=LABEL)


def feature_importances(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Normalised impurity importance of each of the 19 model features, by vector slot."""
    rows = importances(model_for(spark, tables_dir, model_path))
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


def probability_calibration(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Observed bot share per tenth of predicted bot probability on held-out rows."""
    return calibration(_test_scores(spark, tables_dir, model_path))


def threshold_sweep(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Bot-class precision, recall and F1 at probability thresholds 0.1 to 0.9."""
    return sweep(_test_scores(spark, tables_dir, model_path))


def detect_bots_in(model: PipelineModel, features: DataFrame, dst: str | None = None) -> DataFrame:
    """Score every feature row; write (id, prediction) to ``dst`` when given."""
    predictions = prediction_rows(score_accounts(model, features))
    if dst:
        write_snapshot(predictions, dst)
    return predictions


def detect_bots(
    spark: SparkSession, tables_dir: str, dst: str | None = None, model_path: str | None = None
) -> DataFrame:
    """(id, prediction) for every row of the collected feature table."""
    use_utc(spark)
    features = collected_features(read_table(spark, tables_dir, "posts"))
    return detect_bots_in(model_for(spark, tables_dir, model_path), features, dst)


def refresh_predictions(
    spark: SparkSession,
    tables_dir: str,
    features_dst: str | None = None,
    predictions_dst: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Daily refresh: rebuild the feature table from all posts and replace the predictions.

    Both tables are replaced, so running twice on the same input gives the same
    tables; until a run is through, and after one that fails, readers get the former
    ones.  Returns the stored predictions.
    """
    use_utc(spark)
    features_dst = features_dst or fresh_path(spark, "features")
    predictions_dst = predictions_dst or fresh_path(spark, "predictions")
    features = build_features(spark, table_path(tables_dir, "posts"), features_dst)
    detect_bots_in(model_for(spark, tables_dir, model_path), features, predictions_dst)
    return read_snapshot(spark, predictions_dst)


def prediction_consensus(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """One verdict per account from its observation-level predictions (NULL on an exact tie)."""
    p = detect_bots(spark, tables_dir, model_path=model_path)
    per_id = p.groupBy("id").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(F.col("prediction") == 1.0).alias("bot_votes")
    )
    verdict = (
        F.when(F.col("bot_votes") * 2 > F.col("observations"), F.lit(1.0))
        .when(F.col("bot_votes") * 2 < F.col("observations"), F.lit(0.0))
    )
    return per_id.withColumn("verdict", verdict)


def _profile_scores(spark: SparkSession, tables_dir: str, model_path: str | None) -> DataFrame:
    model = model_for(spark, tables_dir, model_path)
    return score_accounts(model, profile_features(spark, tables_dir))


def score_neighbourhoods(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """(id, prediction) for every fetched profile with a known age."""
    return prediction_rows(_profile_scores(spark, tables_dir, model_path))


def topic_bot_share(
    spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP, model_path: str | None = None
) -> DataFrame:
    """Per keyword, the share of selected posts whose author observation is predicted a bot.

    Each selected post is featurised from its own author snapshot; posts whose
    observation has no feature row (no author, unknown age) are skipped.
    """
    use_utc(spark)
    posts = read_table(spark, tables_dir, "posts")
    kept = written(select_topic_posts(posts, read_table(spark, tables_dir, "keywords"), cap).select("keyword", "id"), "topic-ids")
    ids = kept.select(F.col("id").alias("post_id")).distinct()
    chosen = posts.withColumnRenamed("id", "post_id").join(ids, "post_id", "left_semi")
    obs = from_collected_posts(chosen, keep=["post_id"]).where(F.col("id").isNotNull())
    feats = one_row_per(filter_known_age(account_features(obs, keep=["post_id"])), ["post_id"])
    scored = score_accounts(model_for(spark, tables_dir, model_path), feats).select("post_id", "prediction")
    j = kept.join(scored, kept["id"] == scored["post_id"], "inner")
    out = j.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("prediction") == 1.0).alias("bot_posts")
    )
    return out.withColumn("share", F.col("bot_posts") / F.col("posts"))


def neighbourhood_bot_share(
    spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP, model_path: str | None = None
) -> DataFrame:
    """Per keyword author, the share of its capped, scored followers predicted to be bots."""
    use_utc(spark)
    seeds = written(seeds_of(topic_selection(spark, tables_dir)), "seeds")
    followers = account_relation(seeds, read_table(spark, tables_dir, "follows"), "followers")
    followers = cap_relation(with_profile(followers, read_table(spark, tables_dir, "accounts")), cap)
    scored = _profile_scores(spark, tables_dir, model_path).select(F.col("id").alias("_pid"), "prediction")
    j = followers.join(scored, followers["related_id"].cast("string") == scored["_pid"], "inner")
    out = j.groupBy("keyword", "seed_id").agg(
        F.count(F.lit(1)).alias("followers"), F.count_if(F.col("prediction") == 1.0).alias("bot_followers")
    )
    return out.withColumn("share", F.col("bot_followers") / F.col("followers"))


def compare_stored_models(spark: SparkSession, tables_dir: str, current: str, candidate: str) -> DataFrame:
    """How often two stored models agree on the collected accounts, before one replaces the other.

    ``current`` and ``candidate`` are model folders.  One row per pair of predictions
    that occurs, with its feature rows and its distinct accounts.
    """
    use_utc(spark)
    both = collected_features(read_table(spark, tables_dir, "posts"))
    for name, path in (("current", current), ("candidate", candidate)):
        both = scored_rows(load_model(path), both).withColumnRenamed("prediction", name).drop("bot_probability")
    return both.groupBy("current", "candidate").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("id").alias("accounts")
    )


def keyword_account_report(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per keyword: accounts posting about it, how many are bots, and the bots' share of posts and likes.

    An account has one verdict, taken over all its observations; it is unclear when
    its votes tie or none of its observations has a known age.
    """
    use_utc(spark)
    posts = read_table(spark, tables_dir, "posts").where(F.col("user").isNotNull())
    matches = matched_posts(posts, read_table(spark, tables_dir, "keywords"), {"account": F.col("user.id_str"), "likes": F.col("likeCount")})
    per_account = matches.groupBy("keyword", "account").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("likes").alias("likes")
    )
    verdicts = prediction_consensus(spark, tables_dir, model_path).select(F.col("id").alias("account"), "verdict")
    judged = per_account.join(verdicts, "account", "left")
    bot = F.col("verdict") == 1.0
    return judged.groupBy("keyword").agg(
        F.count("account").alias("accounts"),
        F.count_if(bot).alias("bot_accounts"),
        F.count_if(F.col("verdict").isNull() & F.col("account").isNotNull()).alias("unclear_accounts"),
        F.sum("posts").alias("posts"),
        F.coalesce(F.sum(F.when(bot, F.col("posts"))), F.lit(0)).alias("bot_posts"),
        F.sum("likes").alias("likes"),
        F.coalesce(F.sum(F.when(bot, F.col("likes"))), F.lit(0)).alias("bot_likes"),
    )


def _long_features(features: DataFrame) -> DataFrame:
    """(feature, value) rows of the numeric feature columns, NULLs dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES])
    return features.select(F.explode(pairs).alias("_f")).select("_f.*").where(F.col("value").isNotNull())


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles (0.01, 0.25, 0.5, 0.75, 0.99) of each numeric collected feature."""
    use_utc(spark)
    long = _long_features(collected_features(read_table(spark, tables_dir, "posts")))
    qs = F.array(*[F.lit(q) for q in FEATURE_QUANTILES])
    est = long.groupBy("feature").agg(F.percentile_approx("value", qs, QUANTILE_ACCURACY).alias("v"))
    return est.select("feature", F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("p")).select(
        "feature", F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and approximate median of each numeric feature, training corpus beside collected accounts."""
    use_utc(spark)
    train = _long_features(labelled_corpus(spark, tables_dir).where(F.col("split") == "train")).withColumn("side", F.lit("train"))
    collected = _long_features(collected_features(read_table(spark, tables_dir, "posts"))).withColumn("side", F.lit("collected"))
    stats = train.unionByName(collected).groupBy("feature", "side").agg(
        F.avg("value").alias("mean"), F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("median")
    )
    names = spark.createDataFrame([(c,) for c in NUMERIC_FEATURES], "feature string")
    t = stats.where(F.col("side") == "train").select("feature", F.col("mean").alias("train_mean"), F.col("median").alias("train_median"))
    c = stats.where(F.col("side") == "collected").select(
        "feature", F.col("mean").alias("collected_mean"), F.col("median").alias("collected_median")
    )
    out = names.join(t, "feature", "left").join(c, "feature", "left")
    return out.select("feature", "train_mean", "collected_mean", "train_median", "collected_median")


"""Reviews of the bot model: what a verdict rests on, and which labelled sources make the best model."""

from __future__ import annotations

import logging
from functools import reduce
from itertools import combinations
from math import fsum

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botscope.operators.metrics import curve_areas
from botscope.operators.model import LABEL, save_model, train_forest, usable_for_fitting
from botscope.plans.corpus import build_training_corpus, labelled_corpus
from botscope.plans.features import profile_features
from botscope.plans.model import labelled_test_rows, model_for, scored_rows
from botscope.schemas import MODEL_FEATURES
from botscope.session import use_utc, written
from botscope.sources.tables import read_table

log = logging.getLogger(__name__)

# Ranks this far from the middle, as a share of all, are looked at to find an exact median.
MEDIAN_MARGIN = 0.001
SKETCH_ACCURACY = 10_000

# Held-out datasets that are scored together; two of them have one class each.
TEST_SETS = {
    "midterm-2018": "midterm-2018",
    "botwiki-2019": "botwiki-verified-2019",
    "verified-2019": "botwiki-verified-2019",
    "mixed-2017": "mixed-2017",
    "retweet-bots-2019": "retweet-bots-2019",
}


def lower_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median): the exact median of ``value`` per key, the lower middle value of an even count.

    A sketch brackets the middle first, so that only values near it are brought into order.
    """
    rows = written(rows.select(key, value), "values")
    around = F.array(F.lit(0.5 - MEDIAN_MARGIN), F.lit(0.5 + MEDIAN_MARGIN))
    sketch = rows.groupBy(key).agg(F.count(value).alias("_n"), F.percentile_approx(value, around, SKETCH_ACCURACY).alias("_ends"))
    near = rows.join(F.broadcast(written(sketch, "brackets")), key).where(F.col(value) <= F.col("_ends")[1])
    below = F.col(value) < F.col("_ends")[0]
    # All values below the bracket count as one step.
    steps = near.groupBy(key, F.when(~below, F.col(value)).alias("_at")).agg(F.count(F.lit(1)).alias("_rows"), F.first("_n").alias("_n"))
    upto = F.sum("_rows").over(Window.partitionBy(key).orderBy(F.col("_at").asc_nulls_first()))
    return steps.withColumn("_upto", upto).where(F.col("_upto") * 2 >= F.col("_n")).groupBy(key).agg(F.min("_at").alias("median"))


def typical_humans(corpus: DataFrame) -> dict[str, float]:
    """Median of each model feature over the usable human training rows; empty without any."""
    humans = corpus.where((F.col("split") == "train") & (F.col(LABEL) == 0.0) & usable_for_fitting(corpus))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in MODEL_FEATURES])
    medians = lower_medians(humans.select(F.explode(pairs).alias("_f")).select("_f.*"), "feature", "value")
    return {r.feature: r.median for r in medians.collect()}


def explain_bot_verdicts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """What each of the 19 features does to the bot probability of every fetched profile.

    ``effect`` is how much the probability falls when only this feature is set to that of a
    typical human account: positive effects speak for a bot.  Every profile is scored as it is
    and once for each feature, where it is read; nothing is shuffled.
    """
    use_utc(spark)
    model = model_for(spark, tables_dir, model_path)
    typical = typical_humans(labelled_corpus(spark, tables_dir))
    number = {c: F.col(c).cast("double") for c in MODEL_FEATURES}
    profiles = profile_features(spark, tables_dir).select("id", *[v.alias(c) for c, v in number.items()])
    scored = scored_rows(model, profiles).drop("prediction").withColumnRenamed("bot_probability", "as_is")
    usual = {c: F.lit(typical.get(c)).cast("double") for c in MODEL_FEATURES}
    changed = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(c).alias("value"),
            usual[c].alias("typical"),
            *[(usual[c] if other == c else F.col(other)).alias(other) for other in MODEL_FEATURES],
        )
        for c in MODEL_FEATURES
    ]
    variants = scored.select("id", "as_is", F.explode(F.array(*changed)).alias("_v")).select("id", "as_is", "_v.*")
    effect = F.when(F.col("typical").isNotNull(), F.col("as_is") - F.col("bot_probability"))
    return scored_rows(model, variants).select(
        "id", "feature", "value", "typical", F.col("as_is").alias("bot_probability"), effect.alias("effect")
    )


def choose_training_data(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Compare models fitted on every combination of labelled sources, and mark the one that generalises best.

    All CSV sets are one source, every other training dataset is its own.  A model's score on
    a held-out set is its area under the ROC curve; the largest mean wins, then fewer
    training rows.  The chosen model is stored at ``model_path`` when given.  There is one fit
    per combination, so the number of fits doubles with every further source.
    """
    use_utc(spark)
    corpus = build_training_corpus(spark, tables_dir)
    csv_sets = [r.dataset for r in read_table(spark, tables_dir, "csv_accounts").select("dataset").distinct().collect()]
    source = F.when(F.col("dataset").isin(csv_sets), F.lit("csv")).otherwise(F.col("dataset"))
    train = corpus.where((F.col("split") == "train") & usable_for_fitting(corpus)).withColumn("source", source)
    train = written(train.select("source", LABEL, *MODEL_FEATURES), "usable-training-rows")
    counts = train.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1.0).alias("bots"))
    sizes = {r.source: (r.rows, r.bots) for r in counts.collect()}
    set_name = F.create_map(*[F.lit(x) for pair in TEST_SETS.items() for x in pair])[F.col("dataset")]
    test = written(labelled_test_rows(corpus).select(set_name.alias("test_set"), LABEL, *MODEL_FEATURES), "test-rows")

    fits, scores = {}, []
    for names in (c for n in range(1, len(sizes) + 1) for c in combinations(sorted(sizes), n)):
        rows, bots = (sum(sizes[s][i] for s in names) for i in (0, 1))
        if 0 < bots < rows:
            text = "+".join(names)
            fits[text] = rows, train_forest(train.where(F.col("source").isin(list(names))))
            scored = scored_rows(fits[text][1], test).select("test_set", LABEL, "bot_probability")
            scores.append(written(scored.withColumn("sources", F.lit(text)), "combination-scores"))
            log.info("fitted on %s: %d rows", text, rows)
    columns = "sources string, train_rows bigint, mean_auc double, worst_auc double, chosen boolean"
    if not fits:
        return spark.createDataFrame([], columns)
    areas = curve_areas(reduce(DataFrame.unionByName, scores), ["sources", "test_set"], score="bot_probability", label=LABEL)
    found = {text: [] for text in fits}
    for r in areas.where("areaUnderROC IS NOT NULL").collect():
        found[r.sources].append(r.areaUnderROC)
    auc = {text: (fsum(a) / len(a), min(a)) if a else (None, None) for text, a in found.items()}
    best = min(fits, key=lambda text: (-(auc[text][0] if auc[text][0] is not None else -1.0), fits[text][0], text))
    if model_path:
        save_model(fits[best][1], model_path)
    return spark.createDataFrame([(text, rows, *auc[text], text == best) for text, (rows, _) in fits.items()], columns)

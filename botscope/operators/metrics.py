"""Evaluation metrics of scored rows, as DataFrame aggregates grouped by any keys.

Each metric is computed for every group in one pass, so per-dataset reports
cost the same jobs as a global one.

* ``areaUnderROC``: points (false positive rate, true positive rate) at each
  distinct score from high to low, from (0, 0) to (1, 1); area by trapezoids,
  tied scores forming one step.  NULL unless the group holds both classes.
* ``areaUnderPR``: points (recall, precision) at each distinct score, starting
  at (0, precision of the first point); area by trapezoids.  NULL without
  positives.
* ``accuracy`` and the weighted metrics: per-class precision, recall and F1
  from the confusion counts, weighted by each class's share of true labels; a
  class never predicted has precision 0.  ``weightedRecall`` equals accuracy
  and ``weightedFMeasure`` (beta 1) equals ``f1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("areaUnderROC", "areaUnderPR", "accuracy", "weightedPrecision", "weightedRecall", "f1", "weightedFMeasure")

# Bands of equal width per unit of score in which the curves are cumulated.
SCORE_BANDS = 1024

THRESHOLDS = tuple(round(0.1 * i, 1) for i in range(1, 10))


def _metric_rows(df: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into (keys..., metric, value)."""
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
    return df.select(*keys, F.explode(pairs).alias("_m")).select(*keys, "_m.metric", "_m.value")


def curve_areas(scored: DataFrame, keys: Sequence[str] = (), score: str = "score", label: str = "label") -> DataFrame:
    """Exact areas under the ROC and precision-recall curves per group.

    Rows are first reduced to positive and negative counts per distinct score.
    These are cumulated from the highest score down within narrow score bands,
    each band starting from the sum of those above it, so that no task sorts all
    scores of a group.
    """
    keys = list(keys)
    band = F.coalesce(F.floor(F.col("_s") * SCORE_BANDS), F.lit(-(2**62)))
    pts = scored.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1.0).alias("_pos"), F.count_if(F.col(label) == 0.0).alias("_neg")
    ).withColumn("_band", band)
    group = Window.partitionBy(*keys)
    above = group.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = pts.groupBy(*keys, "_band").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn")).select(
        *keys,
        "_band",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_above_pos"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_above_neg"),
        F.sum("_bp").over(group).alias("P"),
        F.sum("_bn").over(group).alias("N"),
    )
    down = Window.partitionBy(*keys, "_band").orderBy(F.col("_s").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = pts.withColumn("tp", F.sum("_pos").over(down)).withColumn("fp", F.sum("_neg").over(down))
    cum = within.join(bands, [*keys, "_band"]).withColumns(
        {"tp": F.col("tp") + F.col("_above_pos"), "fp": F.col("fp") + F.col("_above_neg")}
    )
    prev_tp, prev_fp = F.col("tp") - F.col("_pos"), F.col("fp") - F.col("_neg")
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    prev_precision = F.coalesce(F.try_divide(prev_tp, prev_tp + prev_fp), precision)
    steps = cum.select(
        *keys,
        "P",
        "N",
        (F.col("_neg") * (F.col("tp") + prev_tp) / 2.0).alias("_roc"),
        (F.col("_pos") * (precision + prev_precision) / 2.0).alias("_pr"),
    )
    areas = steps.groupBy(*keys).agg(
        F.first("P").alias("P"), F.first("N").alias("N"), F.sum("_roc").alias("_roc"), F.sum("_pr").alias("_pr")
    )
    return areas.select(
        *keys,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_roc") / (F.col("P") * F.col("N"))).alias("areaUnderROC"),
        F.when(F.col("P") > 0, F.col("_pr") / F.col("P")).otherwise(0.0).alias("areaUnderPR"),
    )


def confusion(scored: DataFrame, keys: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (keys..., true label, predicted label) pair that occurs."""
    return scored.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def weighted_metrics(counts: DataFrame, keys: Sequence[str] = (), beta: float = 1.0) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F-measures from confusion counts."""
    keys = list(keys)
    per_class = counts.select(
        *keys,
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("cls"),
                    F.col("rows").alias("actual"),
                    F.lit(0).cast("bigint").alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("tp"),
                ),
                F.struct(
                    F.col("prediction").alias("cls"),
                    F.lit(0).cast("bigint").alias("actual"),
                    F.col("rows").alias("predicted"),
                    F.lit(0).cast("bigint").alias("tp"),
                ),
            )
        ).alias("_c"),
    ).select(*keys, "_c.*")
    cls = per_class.groupBy(*keys, "cls").agg(
        F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp")
    )
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(F.lit(0.0))
    b2 = beta * beta

    def f_measure(b2: float) -> Column:
        return F.when(p + r > 0, (1.0 + b2) * p * r / (b2 * p + r)).otherwise(F.lit(0.0))

    scored = cls.select(*keys, "actual", "tp", p.alias("p"), r.alias("r"), f_measure(1.0).alias("f1c"), f_measure(b2).alias("fbc"))
    n = F.sum("actual")
    out = scored.groupBy(*keys).agg(
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("p") * F.col("actual")) / n).alias("weightedPrecision"),
        (F.sum(F.col("r") * F.col("actual")) / n).alias("weightedRecall"),
        (F.sum(F.col("f1c") * F.col("actual")) / n).alias("f1"),
        (F.sum(F.col("fbc") * F.col("actual")) / n).alias("weightedFMeasure"),
    )
    return out


def binary_metrics(
    scored: DataFrame,
    keys: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """The seven metrics per group as (keys..., metric, value) rows."""
    keys = list(keys)
    # A constant group stands in for "all rows", so the two halves always
    # meet in an equi-join on the group keys.
    groups = keys or ["_all"]
    rows = scored.select(
        *(keys or [F.lit(0).alias("_all")]),
        F.col(score).cast("double").alias("score"),
        F.col(label).cast("double").alias("label"),
        F.col(prediction).cast("double").alias("prediction"),
    )
    areas = curve_areas(rows, groups)
    weighted = weighted_metrics(confusion(rows, groups), groups)
    return _metric_rows(areas.join(weighted, groups), keys, METRICS)


def threshold_sweep(scored: DataFrame, probability: str = "bot_probability", label: str = "bot") -> DataFrame:
    """Precision, recall and F1 of the bot class when flagging probability > t, t = 0.1 ... 0.9.

    One aggregation computes every threshold's counts; no per-threshold scan.
    """
    p, y = F.col(probability), F.col(label) == 1.0
    aggs = [F.count_if(y).alias("bots")]
    for i, t in enumerate(THRESHOLDS):
        aggs.append(F.count_if(p > t).alias(f"flagged_{i}"))
        aggs.append(F.count_if((p > t) & y).alias(f"hit_{i}"))
    totals = scored.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).alias("threshold"), F.col(f"flagged_{i}").alias("flagged"), F.col(f"hit_{i}").alias("hit"))
                for i, t in enumerate(THRESHOLDS)
            ]
        )
    )
    per_t = totals.select("bots", rows.alias("r")).select("bots", "r.*")
    precision = F.when(F.col("flagged") > 0, F.col("hit") / F.col("flagged"))
    recall = F.when(F.col("bots") > 0, F.col("hit") / F.col("bots"))
    out = per_t.select(F.col("threshold").cast("double"), precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1)


def probability_calibration(scored: DataFrame, probability: str = "bot_probability", label: str = "bot") -> DataFrame:
    """Rows, mean probability and observed bot share per tenth of predicted probability."""
    band = F.least(F.floor(F.col(probability) * 10), F.lit(9)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg(F.col(label)).alias("bot_share"),
    )

"""Bot classifier: feature vector, random forest, scoring and persistence."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botscope.schemas import MODEL_FEATURES

LABEL = "bot"

# Forest settings: 20 trees of depth at most 5, 32 bins, Gini impurity,
# bootstrap with full subsampling, square-root feature subsets, seed 42.
FOREST_PARAMS = dict(
    numTrees=20,
    maxDepth=5,
    maxBins=32,
    impurity="gini",
    bootstrap=True,
    subsamplingRate=1.0,
    featureSubsetStrategy="sqrt",
    minInstancesPerNode=1,
    minInfoGain=0.0,
    seed=42,
)

# Fitting splits the rows by their number alone: the same rows then give the same
# trees whatever partitioning the input arrived with.
MIN_FIT_PARTITIONS = 16
ROWS_PER_FIT_PARTITION = 250_000


def assemble_features() -> VectorAssembler:
    """Pack the 19 model features; booleans become 0/1 and NULL becomes NaN."""
    return VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features", handleInvalid="keep")


def usable_for_fitting(rows: DataFrame) -> Column:
    """True when the label and every model feature are present and not NaN."""
    checks = [F.col(LABEL).isNotNull() & ~F.isnan(F.col(LABEL))]
    for c in MODEL_FEATURES:
        col = F.col(c)
        check = col.isNotNull()
        if dict(rows.dtypes)[c] in ("double", "float"):
            check = check & ~F.isnan(col)
        checks.append(check)
    return reduce(lambda a, b: a & b, checks)


def train_forest(train: DataFrame, **overrides) -> PipelineModel:
    """Fit the assembler and forest on usable rows, in a repeatable row layout."""
    params = {**FOREST_PARAMS, **overrides}
    usable = train.where(usable_for_fitting(train)).select(*MODEL_FEATURES, LABEL)
    partitions = max(MIN_FIT_PARTITIONS, usable.count() // ROWS_PER_FIT_PARTITION)
    ordered = usable.repartition(partitions, *MODEL_FEATURES, LABEL).sortWithinPartitions(*MODEL_FEATURES, LABEL)
    forest = RandomForestClassifier(labelCol=LABEL, featuresCol="features", **params)
    return Pipeline(stages=[assemble_features(), forest]).fit(ordered)


def score_accounts(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Append features, rawPrediction, probability, prediction and the bot probability."""
    scored = model.transform(features)
    return scored.withColumn("bot_probability", vector_to_array(F.col("probability"))[1])


def prediction_rows(scored: DataFrame) -> DataFrame:
    """Narrow scored rows to (id, prediction)."""
    return scored.select("id", "prediction")


def save_model(model: PipelineModel, path: str) -> None:
    """Store the fitted pipeline, replacing any model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_importances(model: PipelineModel) -> list[tuple[int, str, float]]:
    """(slot, feature, normalised impurity importance) for the 19 model inputs."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray()
    return [(i, name, float(values[i])) for i, name in enumerate(MODEL_FEATURES)]

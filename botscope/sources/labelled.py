"""Labelled account sets in their raw file layouts, and the keyword catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botscope import schemas


# Delimited cells may hold separators, doubled quotes and line breaks inside quotes.
CELL_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "inferSchema": "false"}


def _empty_as_null(cells: DataFrame) -> DataFrame:
    return cells.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cells.columns])


def read_account_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``users.csv`` or ``tweets.csv`` with a header, every cell as text, empty cells as NULL.

    Columns bind by name, never by position; typing happens in the adapter, so
    dirty cells become NULL instead of failing the scan.
    """
    return _empty_as_null(spark.read.options(header="true", **CELL_OPTIONS).csv(path))


def read_profile_json(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read line-mode JSON profiles; ``layout`` is 'flat' or 'nested'."""
    schema = {"flat": schemas.FLAT_PROFILE, "nested": schemas.NESTED_PROFILE}[layout]
    return spark.read.schema(schema).json(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless tab-separated file of (id, label) as two strings."""
    return _empty_as_null(spark.read.options(sep="\t", **CELL_OPTIONS).schema(schemas.LABELS).csv(path))


def read_labelled_sets(
    spark: SparkSession, csv_sets: dict[str, str], flat_sets: dict[str, str], nested_sets: dict[str, str]
) -> dict[str, DataFrame]:
    """The labelled sets as the five tables of the corpus job, each row with its ``dataset``.

    Every argument maps a dataset's name to its folder: CSV sets hold ``users.csv``
    and ``tweets.csv``, the others ``profiles.json`` and ``labels.tsv``.
    """

    def together(parts: dict[str, DataFrame]) -> DataFrame:
        named = [rows.withColumn("dataset", F.lit(name)) for name, rows in parts.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)

    return {
        "csv_accounts": together({n: read_account_csv(spark, f"{d}/users.csv") for n, d in csv_sets.items()}),
        "csv_posts": together({n: read_account_csv(spark, f"{d}/tweets.csv") for n, d in csv_sets.items()}),
        "flat_profiles": together({n: read_profile_json(spark, f"{d}/profiles.json", "flat") for n, d in flat_sets.items()}),
        "nested_profiles": together({n: read_profile_json(spark, f"{d}/profiles.json", "nested") for n, d in nested_sets.items()}),
        "bot_labels": together({n: read_labels(spark, f"{d}/labels.tsv") for n, d in (flat_sets | nested_sets).items()}),
    }


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyword catalogue document, yielding (pos, name) in file order with repeats."""
    doc = spark.read.schema(schemas.KEYWORD_DOCUMENT).option("multiLine", "true").json(path)
    return doc.select(F.posexplode("data").alias("pos", "entry")).select(
        F.col("pos").cast("int").alias("pos"), F.col("entry.name").alias("name")
    )

"""Named Parquet tables under one folder, ``<folder>/<name>.parquet``, and a look at them with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, *names: str) -> None:
    """Make tables of a folder known to ``spark.sql`` under their names, replacing views of these names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order, for a repeatable look at an output."""
    return df.orderBy(*order_by).limit(n)

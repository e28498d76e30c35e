"""Stored tables stay whole when a job fails half-way or runs again; all rows here are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from botscope.plans.topics import topic_selection
from botscope.sources import preview, read_snapshot, register_views, write_snapshot
from botscope.sources.snapshots import versions
from botscope.sources.tables import read_table


def ids(df) -> list[int]:
    return sorted(r["id"] for r in df.collect())


@pytest.mark.parametrize("partition_by", [None, ["half"]])
def test_a_failed_write_leaves_the_former_snapshot(spark, tmp_path, partition_by):
    path, rows = str(tmp_path / "table"), spark.range(10).withColumn("half", F.col("id") % 2)
    write_snapshot(rows.limit(3), path, partition_by=partition_by)
    failing = F.when(F.col("id") == 9, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).cast("long")
    with pytest.raises(Exception, match="broken"):
        write_snapshot(rows.withColumn("id", failing), path, partition_by=partition_by)
    assert ids(read_snapshot(spark, path)) == [0, 1, 2]
    write_snapshot(rows, path, partition_by=partition_by)
    assert ids(read_snapshot(spark, path)) == list(range(10))
    first, second = versions(spark, path)
    assert ids(read_snapshot(spark, path, version=first)) == [0, 1, 2] and first != second


def test_plain_tables_are_read_as_they_are(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    assert ids(read_snapshot(spark, str(tmp_path / "plain"))) == [0, 1, 2]


def test_views_and_previews(spark, small):
    register_views(spark, small, "keywords", "follows")
    first = preview(spark.sql("SELECT pos, name FROM keywords"), ["pos"], 2)
    assert [r["pos"] for r in first.collect()] == [0, 1]
    assert spark.sql("SELECT count(*) FROM follows").first()[0] == read_table(spark, small, "follows").count()

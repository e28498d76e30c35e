"""Labelled corpus and its reports against DuckDB, plus edge rows of the label rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botscope.functions.text import cell_count, cell_present
from botscope.functions.times import parse_api_time, parse_csv_time, parse_zoneless_time
from botscope.operators.corpus import label_encode
from botscope.plans import corpus as C
from tests.conftest import compare_with_sql

CASES = [
    (C.labelled_corpus, C.TRAINING_CORPUS_SQL),
    (C.split_row_counts, C.SPLIT_ROW_COUNTS_SQL),
    (C.corpus_quality_report, C.CORPUS_QUALITY_REPORT_SQL),
    (C.label_conflicts, C.LABEL_CONFLICTS_SQL),
    (C.train_test_overlap, C.TRAIN_TEST_OVERLAP_SQL),
    (C.dataset_feature_summary, C.DATASET_FEATURE_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql, request):
    tables = request.getfixturevalue(scale)
    compare_with_sql(query(spark, tables), tables, sql)


def test_csv_cells(spark):
    df = spark.createDataFrame([(None,), ("",), ("0",), ("1",), ("NULL",), (" 12",), ("12.0",), ("12.5",)], "c string")
    got = df.select(cell_present("c").alias("p"), cell_count("c").alias("n")).collect()
    assert [r.p for r in got] == [False, False, True, True, True, True, True, True]
    assert [r.n for r in got] == [None, None, 0, 1, None, 12, 12, None]


def test_label_encoding(spark):
    df = spark.createDataFrame([("bot",), ("human",), ("Bot",), (None,), ("bot ",)], "label string")
    assert [r[0] for r in df.select(label_encode("label")).collect()] == [1.0, 0.0, 0.0, None, 0.0]


def test_service_times(spark):
    df = spark.createDataFrame(
        [("Mon Jan 02 03:04:05 +0000 2023",), ("Mon Jan 2 03:04:05 +0200 2023",), ("Mon Feb 30 03:04:05 +0000 2023",), ("junk",), (None,), ("xyz Jan 02 03:04:05 +0000 2023",), ("Mon Jan 02 03:04:05 +0000 2023" + " " * 50 + "x",)],
        "s string",
    )
    got = [r[0] for r in df.select(F.unix_seconds(parse_api_time("s"))).collect()]
    assert got == [1672628645, 1672621445, None, None, None, None, None]
    z = spark.createDataFrame([("Mon Jan 02 03:04:05 2023",)], "s string")
    assert z.select(F.unix_seconds(parse_zoneless_time("s"))).first()[0] == 1672628645
    c = spark.createDataFrame([("2023-01-02 03:04:05",), ("0000-00-00 00:00:00",)], "s string")
    assert [r[0] for r in c.select(F.unix_seconds(parse_csv_time("s"))).collect()] == [1672628645, None]


def test_written_corpus_has_both_splits(spark, small, tmp_path):
    stored = C.build_training_corpus(spark, small, str(tmp_path / "corpus"))
    assert stored.count() == C.labelled_corpus(spark, small).count()
    assert {r.split for r in stored.select("split").distinct().collect()} == {"train", "test"}

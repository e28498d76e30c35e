"""Physical plans: pruned scans, filters below shuffles, no Python in feature and keyword plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from botscope.operators.topics import matched_posts, report_fields
from botscope.plans import features
from botscope.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_reads_two_columns_and_runs_no_python(spark, medium):
    plan = _plan(features.posts_features(spark, medium))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FileScan parquet [date" in plan and ",user" in plan and "rawContent" not in plan


def test_posts_without_a_keyword_are_dropped_before_the_shuffle(spark, medium):
    posts, keywords = (read_table(spark, medium, name) for name in ("posts", "keywords"))
    plan = _plan(matched_posts(posts, keywords, report_fields() | {"rawContent": F.col("rawContent")}))
    assert "BroadcastHashJoin" in plan  # the few posts of which only some copies carry a keyword
    assert "SortMergeJoin" not in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    below = plan[plan.index("Exchange hashpartitioning(id") :]
    assert "Filter ((size(keywords" in below and "quoteCount" not in below
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

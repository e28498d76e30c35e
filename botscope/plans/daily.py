"""The daily chain: from the keyword catalogue file to the stored predictions of the day's authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botscope.operators.features import collected_features
from botscope.operators.topics import DEFAULT_CAP, select_topic_posts
from botscope.plans.model import detect_bots_in, model_for
from botscope.session import fresh_path, use_utc
from botscope.sources.dumps import append_by_topic, read_by_topic
from botscope.sources.labelled import read_keywords
from botscope.sources.snapshots import read_snapshot, write_snapshot
from botscope.sources.tables import read_table


def daily_collection_run(
    spark: SparkSession,
    tables_dir: str,
    catalogue: str,
    run: str | None = None,
    selected_dst: str | None = None,
    features_dst: str | None = None,
    predictions_dst: str | None = None,
    model_path: str | None = None,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Select posts for the keywords in the file ``catalogue``, and score their authors; returns the predictions.

    ``run`` names the day.  A run that broke off can be started again under its name: its
    posts are appended to ``selected_dst`` once, and features and predictions are always
    made from the posts stored for it.  Both tables are replaced only when the new rows are
    complete; until then readers get the former ones.
    """
    use_utc(spark)
    selected_dst = selected_dst or fresh_path(spark, "topic-posts")
    features_dst = features_dst or fresh_path(spark, "features")
    predictions_dst = predictions_dst or fresh_path(spark, "predictions")
    posts = read_table(spark, tables_dir, "posts")
    append_by_topic(select_topic_posts(posts, read_keywords(spark, catalogue), cap), selected_dst, fmt="parquet", run=run)
    selected = read_by_topic(spark, selected_dst, "id bigint, keyword string", fmt="parquet", run=run)
    write_snapshot(collected_features(posts.join(selected, "id", "left_semi")), features_dst)
    detect_bots_in(model_for(spark, tables_dir, model_path), read_snapshot(spark, features_dst), predictions_dst)
    return read_snapshot(spark, predictions_dst)

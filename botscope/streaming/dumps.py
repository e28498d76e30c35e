"""Incremental jobs over landed dump files: features, scores, hourly keyword counts, new authors.

Each job reads the landed-post files as a stream, so a newly landed file is
processed once and the results stay current without recomputing history.
Deduplication state lives in the query checkpoint; on a cluster, the RocksDB
state store keeps large state on local disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from botscope import schemas
from botscope.functions.paths import topic_from_path
from botscope.functions.tags import post_tags
from botscope.functions.times import parse_iso_time
from botscope.operators.features import account_features, filter_known_age, from_collected_posts
from botscope.operators.model import prediction_rows, score_accounts
from botscope.operators.topics import catalogue_keywords
from botscope.schemas import FEATURE_COLUMNS
from botscope.plans.features import AGE_SQL, FEATURE_SELECT_SQL, POST_OBSERVATIONS_SQL
from botscope.session import use_utc, written
from botscope.sources.tables import read_table, table_path
from botscope.streaming.changes import ChangeLog, newest
from botscope.streaming.common import locations, run_change_log, run_to_files, stream_files


def landed_posts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed-post files as a stream with the declared post schema."""
    use_utc(spark)
    return stream_files(
        spark, table_path(tables_dir, "posts"), schemas.LANDED_POST, max_files_per_trigger=max_files_per_trigger
    )


def observation_digest(features: DataFrame) -> Column:
    """32 bytes that are equal for feature rows with equal values, NULL included."""
    # Adding zero turns a negative zero into a positive one, to which it is equal.
    values = [F.col(f.name) + 0.0 if isinstance(f.dataType, FractionalType) else F.col(f.name) for f in features.schema if f.name in FEATURE_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.struct(*[v.alias(str(i)) for i, v in enumerate(values)])), 256))


def new_feature_rows(posts: DataFrame) -> DataFrame:
    """Feature rows of a post stream, each distinct 22-column row emitted once; state keeps a digest of each."""
    feats = filter_known_age(account_features(from_collected_posts(posts)))
    return feats.withColumn("_digest", observation_digest(feats)).dropDuplicates(["_digest"]).drop("_digest")


def stream_features(
    spark: SparkSession,
    tables_dir: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append feature rows of newly landed posts; the table equals the batch feature job."""
    sink, checkpoint = locations(spark, "stream-features", sink, checkpoint)
    run_to_files(new_feature_rows(landed_posts(spark, tables_dir, max_files_per_trigger)), sink, checkpoint)
    return spark.read.parquet(sink).select(*FEATURE_COLUMNS)


def stream_score_dumps(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score each new distinct feature row as its file lands; append (id, prediction).

    The model is loaded once per run (``model_path``, else the model trained on
    the labelled corpus in ``tables_dir``).
    """
    from botscope.plans.model import model_for

    sink, checkpoint = locations(spark, "stream-scores", sink, checkpoint)
    model = model_for(spark, tables_dir, model_path)
    feats = new_feature_rows(landed_posts(spark, tables_dir, max_files_per_trigger))
    run_to_files(prediction_rows(score_accounts(model, feats)), sink, checkpoint)
    return spark.read.parquet(sink).select("id", "prediction")


def stream_keyword_hourly_counts(
    spark: SparkSession,
    tables_dir: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running distinct matching posts per keyword and UTC posting hour, late files included.

    No watermark: a file may land months after its posts, and its posts still
    count in their hour.  Each post is counted once (copies dropped by id);
    the per-hour counts are written as a change log.
    """
    sink, checkpoint = locations(spark, "keyword-hours", sink, checkpoint)
    posts = landed_posts(spark, tables_dir, max_files_per_trigger)
    timed = posts.select("id", "rawContent", parse_iso_time(F.col("date")).alias("posted_at")).where(
        F.col("posted_at").isNotNull()
    )
    once = timed.dropDuplicates(["id"])
    kw = catalogue_keywords(read_table(spark, tables_dir, "keywords"))
    tagged = once.select("id", "posted_at", F.explode(post_tags("rawContent")).alias("tag"))
    matched = tagged.join(kw, tagged["tag"] == kw["keyword"], "inner")
    counts = matched.groupBy("keyword", F.date_trunc("hour", "posted_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    log = ChangeLog(spark, sink, counts.schema, newest(["keyword", "hour_start"]))
    run_change_log(counts, log, checkpoint)
    return log.current()


def stream_new_authors(
    spark: SparkSession,
    tables_dir: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each (topic, author) pair of the landed dump files with the earliest landing of its rows.

    ``sink`` receives every pair once, when it first appears, to feed the
    neighbourhood crawl.  Files may land in any order, so the landing times are a
    running minimum beside it, in ``<sink>-landed``.
    """
    sink, checkpoint = locations(spark, "new-authors", sink, checkpoint)
    posts = landed_posts(spark, tables_dir, max_files_per_trigger)
    seen = posts.where(F.col("user.id").isNotNull()).select(
        topic_from_path("source_file").alias("topic"), F.col("user.id").alias("author_id"), "landed_at"
    )
    run_to_files(seen.select("topic", "author_id").dropDuplicates(), sink, f"{checkpoint}/new")
    firsts = seen.groupBy("topic", "author_id").agg(F.min("landed_at").alias("first_landed_at"))
    log = ChangeLog(spark, f"{sink}-landed", firsts.schema, newest(["topic", "author_id"]))
    run_change_log(firsts, log, f"{checkpoint}/landed")
    return log.current()


def stream_author_observations(
    spark: SparkSession,
    tables_dir: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per account, its distinct feature observations and when the latest of them landed.

    An observation landed with the earliest post that gives it, so repeats add nothing
    in whatever order files arrive.  Each batch logs its new observations in
    ``<sink>-observations`` and to ``sink`` only the accounts whose count or time
    changed: those to score again.  A retried batch reads earlier batches alone and
    overwrites its own rows.
    """
    sink, checkpoint = locations(spark, "author-observations", sink, checkpoint)
    schema = spark.createDataFrame([], "id string, observation binary, landed_at timestamp").schema

    def earliest(logged: DataFrame) -> DataFrame:
        return logged.groupBy("id", "observation").agg(F.min("landed_at").alias("landed_at"), F.max("batch").alias("batch"))

    log = ChangeLog(spark, f"{sink}-observations", schema, earliest)

    def changed_accounts(batch: DataFrame, batch_id: int) -> DataFrame:
        new = batch.groupBy("id", "observation").agg(F.min("landed_at").alias("landed_at"))
        known = log.rows(before=batch_id).join(new.select("id").distinct(), "id", "left_semi").withColumn("known_at", F.col("landed_at"))
        both = written(
            new.withColumn("known_at", F.lit(None).cast("timestamp"))
            .unionByName(known.drop("batch"))
            .groupBy("id", "observation")
            .agg(F.min("landed_at").alias("landed_at"), F.min("known_at").alias("known_at")),
            "observations-of-batch",
        )
        fresh = both.where(F.col("known_at").isNull() | (F.col("landed_at") < F.col("known_at")))
        log.write(fresh, batch_id)
        accounts = both.groupBy("id").agg(
            F.count(F.lit(1)).alias("observations"),
            F.max("landed_at").alias("changed_at"),
            F.count("known_at").alias("_count"),
            F.max("known_at").alias("_at"),
        )
        same = (F.col("observations") == F.col("_count")) & F.col("changed_at").eqNullSafe(F.col("_at"))
        return accounts.where(~same).select("id", "observations", "changed_at")

    obs = from_collected_posts(landed_posts(spark, tables_dir, max_files_per_trigger), keep=["landed_at"])
    feats = filter_known_age(account_features(obs, keep=["landed_at"])).where(F.col("id").isNotNull())
    observed = feats.select("id", observation_digest(feats).alias("observation"), "landed_at")
    result = spark.createDataFrame([], "id string, observations bigint, changed_at timestamp").schema
    accounts = ChangeLog(spark, sink, result, newest(["id"]))
    run_change_log(observed, accounts, checkpoint, output_mode="append", change=changed_accounts)
    return accounts.current()


# DuckDB reference statements of the final stream results.
STREAM_AUTHOR_OBSERVATIONS_SQL = f"""
WITH obs AS ({POST_OBSERVATIONS_SQL.replace("SELECT", "SELECT landed_at,", 1)}),
aged AS (SELECT *, {AGE_SQL} AS user_age FROM obs),
firsts AS (
  SELECT * EXCLUDE (landed_at), min(landed_at) AS landed_at
  FROM (SELECT landed_at, {FEATURE_SELECT_SQL} FROM aged WHERE user_age IS NOT NULL AND id IS NOT NULL)
  GROUP BY ALL
)
SELECT id, count(*) AS observations, max(landed_at) AS changed_at FROM firsts GROUP BY id
"""

STREAM_NEW_AUTHORS_SQL = """
SELECT replace(string_split(source_file, '/')[-1], '.json', '') AS topic, "user".id AS author_id,
  min(landed_at) AS first_landed_at
FROM posts WHERE "user" IS NOT NULL AND "user".id IS NOT NULL GROUP BY 1, 2
"""

STREAM_KEYWORD_HOURLY_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT lower(name) AS keyword FROM keywords WHERE name IS NOT NULL),
p AS (
  SELECT DISTINCT id, try_cast("date" AS TIMESTAMPTZ) AS posted_at, rawContent FROM posts
  WHERE try_cast("date" AS TIMESTAMPTZ) IS NOT NULL
),
t AS (
  SELECT DISTINCT id, posted_at,
    unnest(regexp_extract_all(lower(rawContent), '(?:^|[^\\p{L}\\p{N}_])[#$]([\\p{L}\\p{N}_]+)', 1)) AS tag
  FROM p
)
SELECT k.keyword, date_trunc('hour', t.posted_at) AS hour_start, count(DISTINCT t.id) AS posts
FROM t JOIN k ON k.keyword = t.tag GROUP BY 1, 2
"""

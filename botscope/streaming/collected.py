"""One table of all collected posts, whether they landed in dump files or came over the relay.

Both inputs are streams with a checkpoint, so a run takes in what is new.  What a batch
brings is logged as a row of the largest values seen for every post, and a row for every
copy (its place in a file, or its offset in the topic).  Values merge by maximum and copies as
a set.  So the order of arrival, the cut into batches and inputs that come twice make no difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from botscope import schemas
from botscope.functions.times import parse_iso_time
from botscope.operators.messages import is_heartbeat, is_json_object, key_text
from botscope.operators.topics import report_fields
from botscope.session import fresh_path, use_utc
from botscope.sources.snapshots import read_snapshot, write_snapshot
from botscope.sources.tables import table_path
from botscope.streaming.changes import ChangeLog
from botscope.streaming.common import locations, run_batches, stream_files
from botscope.streaming.relay import subscribe

VALUES = ["posted_at", "author_id", "rawContent", "lang", "reply_count", "like_count", "retweet_count"]

# A copy is (file, position) or (partition, offset); rows with the values of a post have neither.
COPY = ["source_file", "partition", "position"]

LOGGED = StructType(
    [
        StructField("id", LongType()),
        StructField("source_file", StringType()),
        StructField("partition", IntegerType()),
        StructField("position", LongType()),
        StructField("posted_at", TimestampType()),
        StructField("author_id", LongType()),
        StructField("rawContent", StringType()),
        StructField("lang", StringType()),
        StructField("reply_count", LongType()),
        StructField("like_count", LongType()),
        StructField("retweet_count", LongType()),
    ]
)


def file_copies(posts: DataFrame) -> DataFrame:
    """Landed dump rows in the columns of the log."""
    fields = report_fields() | {"rawContent": F.col("rawContent")}
    return posts.select(
        "id", "source_file", F.lit(None).cast("int").alias("partition"), F.col("file_pos").cast("bigint").alias("position"), *[fields[c].alias(c) for c in VALUES]
    )


def _typed(path: str, json_type: str) -> Column:
    """The value at ``path`` of the message if it is of that JSON type, else NULL; numbers must be whole."""
    value = F.try_variant_get("message", path, "variant")
    found, spark_type = {"text": ("STRING", "string"), "number": ("BIGINT", "bigint")}[json_type]
    return F.when(F.schema_of_variant(value) == found, F.try_variant_get("message", path, spark_type))


def read_messages(messages: DataFrame) -> DataFrame:
    """Data messages with the values of their post; ``id`` is NULL where the value is no object with a whole number as id."""
    value = F.col("value").cast("string")
    data = messages.where(~is_heartbeat("key")).select(key_text("key").alias("key"), "partition", "offset", value.alias("value"))
    parsed = data.withColumn("message", F.when(is_json_object(F.col("value")), F.try_parse_json("value")))
    values = {
        "posted_at": parse_iso_time(_typed("$.date", "text")),
        "author_id": _typed("$.user.id", "number"),
        "rawContent": _typed("$.rawContent", "text"),
        "lang": _typed("$.lang", "text"),
        "reply_count": _typed("$.replyCount", "number"),
        "like_count": _typed("$.likeCount", "number"),
        "retweet_count": _typed("$.retweetCount", "number"),
    }
    return parsed.select("key", "partition", "offset", "value", _typed("$.id", "number").alias("id"), *[c.alias(n) for n, c in values.items()])


def fold_copies(copies: DataFrame) -> DataFrame:
    """Per post one row with its largest values, and one row without values for every copy."""
    batch = F.max("batch").alias("batch")
    posts = copies.groupBy("id").agg(*[F.max(c).alias(c) for c in VALUES], batch)
    places = copies.where("position IS NOT NULL").groupBy("id", *COPY).agg(batch)
    return posts.unionByName(places, allowMissingColumns=True).select(*copies.columns)


def merged_posts(copies: DataFrame) -> DataFrame:
    """One row per post: its largest values and the number of its distinct copies in files and in the topic."""
    places = copies.where("position IS NOT NULL").select("id", *COPY).distinct()
    counted = places.select("id", *[F.lit(None).cast(LOGGED[c].dataType).alias(c) for c in VALUES], F.col("source_file").isNotNull().alias("in_file"))
    rows = copies.select("id", *VALUES, F.lit(None).cast("boolean").alias("in_file")).unionByName(counted)
    return rows.groupBy("id").agg(
        *[F.max(c).alias(c) for c in VALUES],
        F.count_if("in_file").alias("file_copies"),
        F.count_if(~F.col("in_file")).alias("message_copies"),
    )


def merge_collected_posts(
    spark: SparkSession,
    tables_dir: str,
    dst: str | None = None,
    sink: str | None = None,
    quarantine: str | None = None,
    checkpoint: str | None = None,
    transport: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Merge newly landed dump files and relayed messages into the post table at ``dst``; returns the table.

    ``sink`` holds the logs of what was merged.  Unusable messages go to ``quarantine`` as
    they were received.  ``transport`` and ``options``, such as ``startingOffsets``, are those of
    :func:`botscope.streaming.relay.subscribe`.
    """
    use_utc(spark)
    sink, checkpoint = locations(spark, "collected-posts", sink, checkpoint)
    dst, quarantine = dst or fresh_path(spark, "posts"), quarantine or f"{sink}-quarantine"
    files, relayed = (ChangeLog(spark, f"{sink}/{name}", LOGGED, fold_copies) for name in ("files", "messages"))

    def take_files(batch: DataFrame, batch_id: int) -> None:
        files.write(fold_copies(file_copies(batch).withColumn("batch", F.lit(batch_id))), batch_id)

    def take_messages(batch: DataFrame, batch_id: int) -> None:
        read = read_messages(batch)
        unusable = read.where("id IS NULL").select("key", "partition", "offset", "value")
        unusable.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        usable = read.where("id IS NOT NULL").withColumnRenamed("offset", "position").withColumn("source_file", F.lit(None).cast("string"))
        usable = usable.withColumn("batch", F.lit(batch_id)).select(*LOGGED.names, "batch")
        relayed.write(fold_copies(usable), batch_id)

    posts = stream_files(spark, table_path(tables_dir, "posts"), schemas.LANDED_POST, max_files_per_trigger=max_files_per_trigger)
    run_batches(posts, take_files, f"{checkpoint}/files", "append")
    run_batches(subscribe(spark, tables_dir, transport, max_files_per_trigger, **options), take_messages, f"{checkpoint}/messages", "append")
    copies = reduce(DataFrame.unionByName, (log.rows().select(*LOGGED.names) for log in (files, relayed)))
    write_snapshot(merged_posts(copies), dst)
    return read_snapshot(spark, dst)


# DuckDB reference statement of the merged table.
MERGED_POSTS_SQL = """
WITH m AS (
  SELECT "partition", "offset", CAST(decode(value) AS JSON) AS v FROM messages
  WHERE decode(key) <> 'null_message' AND json_valid(decode(value))
),
c AS (
  SELECT id, source_file AS place, file_pos AS position, true AS in_file, try_cast("date" AS TIMESTAMPTZ) AS posted_at, "user".id AS author_id,
    rawContent, lang, replyCount AS reply_count, likeCount AS like_count, retweetCount AS retweet_count FROM posts
  UNION ALL
  SELECT CAST(v->'id' AS BIGINT), CAST("partition" AS VARCHAR), "offset", false, try_cast(v->>'date' AS TIMESTAMPTZ), CAST(v->'user'->'id' AS BIGINT),
    v->>'rawContent', v->>'lang', CAST(v->'replyCount' AS BIGINT), CAST(v->'likeCount' AS BIGINT), CAST(v->'retweetCount' AS BIGINT)
  FROM m WHERE json_type(v->'id') IN ('BIGINT', 'UBIGINT')
)
SELECT id, max(posted_at) AS posted_at, max(author_id) AS author_id, max(rawContent) AS rawContent, max(lang) AS lang,
  max(reply_count) AS reply_count, max(like_count) AS like_count, max(retweet_count) AS retweet_count,
  count(DISTINCT (place, position)) FILTER (WHERE in_file) AS file_copies,
  count(DISTINCT (place, position)) FILTER (WHERE NOT in_file) AS message_copies
FROM c GROUP BY id
"""

"""Jobs over landed dump files: compaction, inventory, repeats, late rows and quarantine.

A landed post row is one element of one dump file, identified by
``(source_file, file_pos)``.  A file that landed twice repeats whole rows, so
every job here takes each file element once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from botscope.functions.paths import topic_from_path
from botscope.functions.times import parse_iso_time
from botscope.operators.topics import one_row_per
from botscope.session import fresh_path, use_utc
from botscope.sources.snapshots import read_snapshot, write_snapshot
from botscope.sources.tables import read_table

# Seconds after its post time beyond which a landed element counts as late.
LATE_AFTER_SECONDS = 86_400

COMPACT_POSTS = StructType(
    [
        StructField("source_file", StringType()),
        StructField("file_pos", IntegerType()),
        StructField("id", LongType()),
        StructField("posted_at", TimestampType()),
        StructField("author_id", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("topic", StringType()),
    ]
)


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "posts")


def file_elements(posts: DataFrame) -> DataFrame:
    """One row per landed file element: topic, position, post id, times and author."""
    rows = posts.select(
        "source_file",
        F.col("file_pos").cast("int").alias("file_pos"),
        "id",
        parse_iso_time(F.col("date")).alias("posted_at"),
        F.col("user.id").alias("author_id"),
        "landed_at",
    )
    elements = one_row_per(rows, ["source_file", "file_pos"])
    return elements.withColumn("topic", topic_from_path("source_file"))


def compact_post_dumps(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Write each landed file element once to Parquet partitioned by topic; return the table.

    Readers filtering on a topic scan only that topic's folder.
    """
    dst = dst or fresh_path(spark, "compact-posts")
    write_snapshot(file_elements(_posts(spark, tables_dir)), dst, partition_by=["topic"])
    stored = read_snapshot(spark, dst, COMPACT_POSTS)
    return stored.select("topic", "source_file", "file_pos", "id", "posted_at", "author_id", "landed_at")


def dump_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: topic, elements, distinct posts, post time range and latest landing."""
    elements = file_elements(_posts(spark, tables_dir))
    return elements.groupBy("source_file").agg(
        F.first("topic").alias("topic"),
        F.count(F.lit(1)).alias("elements"),
        F.count_distinct("id").alias("posts"),
        F.min("posted_at").alias("first_post"),
        F.max("posted_at").alias("last_post"),
        F.max("landed_at").alias("landed_at"),
    )


def posts_in_several_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts stored in two or more dump files, with the sorted topics of those files."""
    placed = _posts(spark, tables_dir).select("id", "source_file").distinct()
    per_post = placed.groupBy("id").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_set(topic_from_path("source_file"))).alias("topics"),
    )
    return per_post.where(F.col("files") >= 2)


def late_arriving_posts(spark: SparkSession, tables_dir: str, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """File elements that landed more than ``after_seconds`` after their post time."""
    elements = file_elements(_posts(spark, tables_dir))
    delay = (F.unix_micros("landed_at") - F.unix_micros("posted_at")) / F.lit(1_000_000.0)
    late = elements.withColumn("_delay", delay).where(F.col("_delay") > after_seconds)
    return late.select(
        "source_file", "file_pos", "id", "posted_at", "landed_at", (F.col("_delay") / 3600.0).alias("delay_hours")
    )


def bad_post_reasons(posts: DataFrame) -> DataFrame:
    """Landed elements that cannot give a feature observation, with the first failing reason."""
    reason = (
        F.when(F.col("user").isNull(), F.lit("no_author"))
        .when(parse_iso_time(F.col("date")).isNull(), F.lit("bad_post_time"))
        .when(parse_iso_time(F.col("user.created")).isNull(), F.lit("bad_created"))
    )
    rows = posts.select("source_file", F.col("file_pos").cast("int").alias("file_pos"), "id", reason.alias("reason"))
    return one_row_per(rows.where(F.col("reason").isNotNull()), ["source_file", "file_pos"])


def quarantine_bad_posts(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Write unusable landed elements and their reasons to their own table; return it."""
    dst = dst or fresh_path(spark, "quarantine-posts")
    write_snapshot(bad_post_reasons(_posts(spark, tables_dir)), dst)
    return read_snapshot(spark, dst)


# DuckDB reference statements.
_TOPIC_SQL = "replace(string_split(source_file, '/')[-1], '.json', '')"

FILE_ELEMENTS_SQL = f"""
SELECT source_file, file_pos, max(id) AS id, max(try_cast("date" AS TIMESTAMPTZ)) AS posted_at,
  max("user".id) AS author_id, max(landed_at) AS landed_at, {_TOPIC_SQL} AS topic
FROM posts GROUP BY source_file, file_pos
"""

COMPACT_POST_DUMPS_SQL = f"""
SELECT topic, source_file, file_pos, id, posted_at, author_id, landed_at FROM ({FILE_ELEMENTS_SQL})
"""

DUMP_FILE_INVENTORY_SQL = f"""
SELECT source_file, any_value(topic), count(*) AS elements, count(DISTINCT id) AS posts,
  min(posted_at), max(posted_at), max(landed_at)
FROM ({FILE_ELEMENTS_SQL}) GROUP BY source_file
"""

POSTS_IN_SEVERAL_FILES_SQL = f"""
SELECT id, count(DISTINCT source_file) AS files, list_sort(list_distinct(list({_TOPIC_SQL}))) AS topics
FROM posts GROUP BY id HAVING count(DISTINCT source_file) >= 2
"""

LATE_ARRIVING_POSTS_SQL = f"""
SELECT source_file, file_pos, id, posted_at, landed_at, (epoch(landed_at) - epoch(posted_at)) / 3600 AS delay_hours
FROM ({FILE_ELEMENTS_SQL}) WHERE epoch(landed_at) - epoch(posted_at) > {LATE_AFTER_SECONDS}
"""

QUARANTINE_BAD_POSTS_SQL = """
SELECT source_file, file_pos, max(id), max(reason) FROM (
  SELECT source_file, file_pos, id, CASE
    WHEN "user" IS NULL THEN 'no_author'
    WHEN try_cast("date" AS TIMESTAMPTZ) IS NULL THEN 'bad_post_time'
    WHEN try_cast("user".created AS TIMESTAMPTZ) IS NULL THEN 'bad_created' END AS reason
  FROM posts
) WHERE reason IS NOT NULL GROUP BY source_file, file_pos
"""

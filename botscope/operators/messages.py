"""Relay-topic messages: heartbeats, decoding, runs of keys and idle stretches.

A message's key is the stem of the dump file its post came from, and its value
one post as JSON.  The producer also sends heartbeats keyed ``null_message``
while idle.  Kafka orders messages only within a partition, so every
sequence-based operator here works per partition in offset order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botscope import schemas
from botscope.functions.times import parse_iso_time

HEARTBEAT_KEY = "null_message"

# Offsets per range in which runs are found before they are joined up.
RANGE_OFFSETS = 1_000_000


def key_text(key: Column | str = "key") -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return c.cast("string")


def is_heartbeat(key: Column | str = "key") -> Column:
    return key_text(key) == F.lit(HEARTBEAT_KEY)


def is_json_object(value: Column) -> Column:
    """True when the whole text is one JSON object (truncated text, or more text after it, is not).

    As the element of an array, text such as ``{} x`` or ``{}, {}`` breaks the array or lengthens it.
    """
    boxed = F.concat(F.lit("["), value, F.lit("]"))
    return F.json_object_keys(value).isNotNull() & F.coalesce(F.json_array_length(boxed) == 1, F.lit(False))


def decode(messages: DataFrame) -> DataFrame:
    """Data messages with key and value as text, the parsed post, and whether it parsed."""
    data = messages.where(~is_heartbeat("key"))
    value = F.col("value").cast("string")
    return data.select(
        key_text("key").alias("key"),
        "partition",
        "offset",
        "timestamp",
        value.alias("value"),
        is_json_object(value).alias("parsed_ok"),
        F.from_json(value, schemas.POST).alias("post"),
    )


def decoded_posts(decoded: DataFrame) -> DataFrame:
    """Typed post rows of messages whose value is a JSON object."""
    ok = decoded.where(F.col("parsed_ok"))
    return ok.select(
        "key",
        "partition",
        "offset",
        F.col("post.id").alias("post_id"),
        parse_iso_time(F.col("post.date")).alias("posted_at"),
        F.col("post.user.id").alias("author_id"),
        F.col("post.rawContent").alias("text"),
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    """Data messages whose value is not a JSON object, as they were received."""
    return decoded.where(~F.col("parsed_ok")).select("key", "partition", "offset", "value")


def landed(decoded: DataFrame) -> DataFrame:
    """Data messages whose value is a JSON object: key, partition, offset and value as text."""
    return decoded.where(F.col("parsed_ok")).select("key", "partition", "offset", "value")


def progress(messages: DataFrame) -> DataFrame:
    """Per partition: messages, heartbeats, data messages, highest offset and latest timestamp."""
    hb = is_heartbeat("key")
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(hb).alias("heartbeats"),
        F.count_if(~hb).alias("data"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("last_timestamp"),
    )


def run_pieces(messages: DataFrame, run_key: Column) -> DataFrame:
    """Runs of equal ``run_key`` per partition in offset order, cut at the ends of offset ranges.

    Working in ranges, no task sorts a whole partition.  ``is_edge`` marks the first
    and last piece of a range, the only ones that can continue in a neighbouring range.
    """
    run = Window.partitionBy("partition", "_range").orderBy("offset")
    same = Window.partitionBy("partition", "_range", "run_key").orderBy("offset")
    keyed = messages.select(
        "partition", "offset", "timestamp", run_key.alias("run_key"), F.floor(F.col("offset") / RANGE_OFFSETS).alias("_range")
    )
    pieces = (
        keyed.withColumn("_island", F.row_number().over(run) - F.row_number().over(same))
        .groupBy("partition", "_range", "run_key", "_island")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.min_by("timestamp", "offset").alias("started"),
        )
        .drop("_island")
    )
    ends = keyed.groupBy("partition", "_range").agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    is_edge = (F.col("first_offset") == F.col("_low")) | (F.col("last_offset") == F.col("_high"))
    return pieces.join(ends, ["partition", "_range"]).select(
        "partition", F.col("_range").alias("range"), "run_key", "first_offset", "last_offset", "messages", "started", is_edge.alias("is_edge")
    )


def join_pieces(pieces: DataFrame, ranges: Sequence[str] = ("range",)) -> DataFrame:
    """Whole runs from the pieces of :func:`run_pieces`; ``ranges`` are the columns that tell ranges apart.

    Only edge pieces, at most two a range, are brought into order.
    """
    columns = ["partition", "run_key", "first_offset", "last_offset", "messages", "started"]
    by_offset = Window.partitionBy("partition").orderBy("first_offset")
    # Inner runs lie between the two edge runs of their range, which then must not be joined.
    place = F.struct(*ranges)
    touches = (F.lag("run_key").over(by_offset) == F.col("run_key")) & (F.lag(place).over(by_offset) != place)
    edges = pieces.where("is_edge").withColumn("_new", F.when(touches, 0).otherwise(1))
    edges = edges.withColumn("_run", F.sum("_new").over(by_offset))
    joined = edges.groupBy("partition", "run_key", "_run").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("messages").alias("messages"),
        F.min_by("started", "first_offset").alias("started"),
    )
    return pieces.where("NOT is_edge").select(*columns).unionByName(joined.select(*columns))


def fold_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces of several batches as whole runs; only the last run of a partition can go on in a later batch.

    ``pieces`` have the number of their ``batch``, and so has the result, whose rows form one range.
    """
    last = pieces.groupBy("partition").agg(F.max("last_offset").alias("_end"), F.max("batch").alias("batch"))
    runs = join_pieces(pieces, ["batch", "range"]).join(last, "partition")
    return runs.withColumns({"range": F.lit(-1).cast("long"), "is_edge": F.col("last_offset") == F.col("_end")}).select(*pieces.columns)


def key_runs(pieces: DataFrame, ranges: Sequence[str] = ("range",)) -> DataFrame:
    """Runs of consecutive data messages with one key, from pieces by key; heartbeats end runs."""
    data = join_pieces(pieces, ranges).where(F.col("run_key") != F.lit(HEARTBEAT_KEY))
    return data.select("partition", "first_offset", "last_offset", F.col("run_key").alias("key"), "messages")


def idle_stretches(messages: DataFrame) -> DataFrame:
    """Maximal runs of consecutive heartbeats per partition, with when each began."""
    idle = join_pieces(run_pieces(messages, is_heartbeat("key"))).where("run_key")
    return idle.select("partition", "first_offset", "last_offset", F.col("messages").alias("heartbeats"), "started")


def first_copies(decoded: DataFrame) -> DataFrame:
    """One row per post id: its earliest message by (timestamp, partition, offset) and the copy count."""
    posts = decoded.where(F.col("parsed_ok") & F.col("post.id").isNotNull())
    per_post = posts.groupBy(F.col("post.id").alias("post_id")).agg(
        F.min(F.struct("timestamp", "partition", "offset", "key")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return per_post.select("post_id", "_first.key", "_first.partition", "_first.offset", "copies")

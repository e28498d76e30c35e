"""Reports over the relay topic as a consumer reads it: decoding, progress, runs, idling.

These read the whole topic as a table; the streaming jobs in
``botscope.streaming.relay`` compute the same results incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botscope.operators.messages import (
    decode,
    decoded_posts,
    first_copies,
    idle_stretches,
    key_runs,
    key_text,
    progress,
    quarantined,
    run_pieces,
)
from botscope.session import fresh_path, use_utc
from botscope.sources.snapshots import write_snapshot
from botscope.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "messages")


def decode_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed posts of the data messages; values that are not JSON objects go to quarantine."""
    decoded = decode(_messages(spark, tables_dir))
    write_snapshot(quarantined(decoded), quarantine or fresh_path(spark, "message-quarantine"))
    return decoded_posts(decoded)


def consumer_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: all messages, heartbeats, data messages, highest offset, latest timestamp."""
    return progress(_messages(spark, tables_dir))


def idle_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal heartbeat-only stretches per partition."""
    return idle_stretches(_messages(spark, tables_dir))


def message_runs_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive same-key data messages per partition, over the whole topic."""
    return key_runs(run_pieces(_messages(spark, tables_dir), key_text("key")))


def distinct_posts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First message and copy count of every relayed post, over the whole topic."""
    return first_copies(decode(_messages(spark, tables_dir)))


# DuckDB reference statements.
_KEY = "decode(key)"
_VALUE = "decode(value)"
_IS_OBJECT = f"(json_valid({_VALUE}) AND json_type({_VALUE}) = 'OBJECT')"

DECODE_MESSAGES_SQL = f"""
SELECT {_KEY} AS key, "partition", "offset",
  TRY_CAST(json_extract_string({_VALUE}, '$.id') AS BIGINT) AS post_id,
  try_cast(json_extract_string({_VALUE}, '$.date') AS TIMESTAMPTZ) AS posted_at,
  TRY_CAST(json_extract_string({_VALUE}, '$.user.id') AS BIGINT) AS author_id,
  json_extract_string({_VALUE}, '$.rawContent') AS text
FROM messages WHERE {_KEY} <> 'null_message' AND {_IS_OBJECT}
"""

CONSUMER_PROGRESS_SQL = f"""
SELECT "partition", count(*) AS messages, count(*) FILTER (WHERE {_KEY} = 'null_message') AS heartbeats,
  count(*) FILTER (WHERE {_KEY} <> 'null_message') AS data, max("offset") AS max_offset, max("timestamp") AS last_timestamp
FROM messages GROUP BY "partition"
"""

_ISLANDS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset")
        - row_number() OVER (PARTITION BY "partition", rk ORDER BY "offset") AS island
FROM (SELECT *, {_KEY} AS rk FROM messages)
"""

IDLE_PERIODS_SQL = f"""
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS heartbeats,
  arg_min("timestamp", "offset") AS started
FROM ({_ISLANDS_SQL.replace(f"{_KEY} AS rk", f"({_KEY} = 'null_message') AS rk")}) WHERE rk
GROUP BY "partition", island
"""

MESSAGE_RUNS_SQL = f"""
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, rk AS key, count(*) AS messages
FROM ({_ISLANDS_SQL}) WHERE rk <> 'null_message'
GROUP BY "partition", rk, island
"""

STREAM_DISTINCT_POSTS_SQL = f"""
SELECT post_id, arg_min(key, o) AS key, arg_min("partition", o) AS "partition", arg_min("offset", o) AS "offset",
  count(*) AS copies
FROM (
  SELECT CASE WHEN {_IS_OBJECT} THEN TRY_CAST(json_extract_string({_VALUE}, '$.id') AS BIGINT) END AS post_id,
    {_KEY} AS key, "partition", "offset", ("timestamp", "partition", "offset") AS o
  FROM messages WHERE {_KEY} <> 'null_message'
) WHERE post_id IS NOT NULL GROUP BY post_id
"""

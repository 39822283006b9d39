"""Device routing and subscription jobs (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import routing as R
from telemetra.sources.tables import read_table


def routed(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.route_device_messages(read_table(spark, source_dir, "device_messages"))


def route_device_messages_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return routed(spark, source_dir).select("topic", "partition", "offset", "destination", "message")


def subscription_sets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.subscription_sets(read_table(spark, source_dir, "subscription_messages"))


def subscription_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.subscription_history(read_table(spark, source_dir, "subscription_messages"))


def subscription_fanout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.subscription_fanout(routed(spark, source_dir), read_table(spark, source_dir, "subscription_messages"))


# Reference SQL (DuckDB, tables registered as views) for the per-session message history.
SESSION_MESSAGE_HISTORY_SQL = """
    SELECT user_id, arg_max(message, seq) AS last_message, string_agg(message, ' | ' ORDER BY seq) AS all_messages,
           count(*) AS messages, max(seq) AS max_seq
    FROM subscription_messages GROUP BY user_id
"""

CURRENT_SUBSCRIPTION_DEVICES_SQL = r"""
    WITH latest AS (
      SELECT user_id, max(seq) AS seq, arg_max(message, seq) AS message FROM subscription_messages GROUP BY user_id),
    inner_text AS (
      SELECT user_id, seq,
             CASE WHEN starts_with(message, '[') AND ends_with(message, ']') AND length(message) >= 2
                  THEN substr(message, 2, length(message) - 2) ELSE message END AS rest
      FROM latest),
    pieces AS (
      SELECT user_id, seq, unnest(string_split(regexp_replace(rest, ',+$', ''), ',')) AS piece
      FROM inner_text WHERE rest = '' OR regexp_replace(rest, ',+$', '') <> '')
    SELECT DISTINCT user_id, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS device, seq
    FROM pieces
"""

"""Streaming device routing and subscription fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import routing as R
from telemetra.streaming.stores import run_available


def route_device_stream(spark: SparkSession, records: DataFrame, sink_path: str, checkpoint_path: str) -> DataFrame:
    """Route a stream of device records into a Parquet sink (exactly-once with the checkpoint)."""
    routed = R.route_device_messages(records).select("topic", "partition", "offset", "destination", "message", "timestamp")
    run_available(
        routed.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint_path)
    )
    return spark.read.parquet(sink_path)


def fanout_stream(spark: SparkSession, records: DataFrame, read_subscriptions, sink_path: str, checkpoint_path: str) -> None:
    """Deliver routed messages to subscribers; subscriptions are re-read for every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = R.route_device_messages(batch)
        out = R.subscription_fanout(routed, read_subscriptions()).withColumn("_batch", F.lit(batch_id))
        out.write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")

    run_available(records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path))

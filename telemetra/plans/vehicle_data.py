"""Raw vehicle data jobs: decoding, sensor points and media documents (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.risk import risk_inputs, risk_level, risk_score
from telemetra.operators import points as P
from telemetra.operators.features import sensor_features
from telemetra.sources import events as E
from telemetra.sources.tables import read_table

DEFAULT_AS_OF = "2026-04-06 00:00:00"


def vehicle_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "vehicle_events")


def points_of(records: DataFrame) -> DataFrame:
    """The merged sensor points of event records."""
    return P.merge_points(E.sensor_readings_with_order(records))


def sensor_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged sensor point store, computed in batch from the event records."""
    return points_of(vehicle_records(spark, source_dir))


def decode_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.decode_events(vehicle_records(spark, source_dir))


def extract_sensor_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.extract_sensor_readings(vehicle_records(spark, source_dir))


def split_media_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.split_media(vehicle_records(spark, source_dir))


def sensor_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_points(spark, source_dir)


def sensor_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_features(sensor_points(spark, source_dir))


def score_windows(windows: DataFrame) -> DataFrame:
    """Score sensor windows; media features are absent there and add nothing."""
    score = risk_score(risk_inputs(windows))
    return windows.select("vehicle_id", "event_timestamp", score.alias("risk_score")).withColumn(
        "risk_level", risk_level(F.col("risk_score"))
    )


def risk_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_windows(sensor_features(sensor_points(spark, source_dir)))


def level_counts(scored: DataFrame, count_name: str = "windows") -> DataFrame:
    """Rows per risk level (NULL its own group) and their share of all rows.

    The share divides by the sum over the grouped result (one row per level),
    so the input is scanned once.
    """
    from pyspark.sql import Window

    per = scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return per.select("risk_level", count_name, (F.col(count_name) / total).alias("share"))


def window_risk_levels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return level_counts(risk_scores_job(spark, source_dir))


def limit_per_series_job(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    return P.limit_per_series(P.points_long(sensor_points(spark, source_dir)), n)


def sensor_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.sensor_totals(sensor_points(spark, source_dir))


def vehicles_by_scenario_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.vehicles_by_scenario(vehicle_records(spark, source_dir))


def time_grid_backfill_job(spark: SparkSession, source_dir: str, end_time: str = DEFAULT_AS_OF,
                           interval_minutes: int = 10) -> DataFrame:
    """The backfill grid: vehicles of the sensor store crossed with ticks of the last 24 h."""
    from telemetra.operators.timeseries import time_grid

    return time_grid(sensor_points(spark, source_dir), F.lit(end_time).cast("timestamp"), 24, interval_minutes)


def publish_events_job(spark: SparkSession, source_dir: str, sink_path: str | None = None) -> DataFrame:
    """Re-publish decoded events (one message per event id) to a file sink standing in for the topic."""
    from telemetra.session import source_tag, work_dir

    messages = E.publish_messages(vehicle_records(spark, source_dir))
    path = sink_path or work_dir(spark, "outbox", source_tag(source_dir), "vehicle_events")
    E.write_messages(messages.select("key", "value", "event_id"), path, "parquet")
    return spark.read.parquet(path).select("event_id", "key", "value")


def event_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality report of the vehicle event topic (drops by reason, defaults applied)."""
    return E.event_quality(vehicle_records(spark, source_dir))


def media_ingest_overwrites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily ingest run, the media documents that were new, overwritten by a redelivery or replaced."""
    return E.media_overwrites(vehicle_records(spark, source_dir))

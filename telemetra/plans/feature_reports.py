"""A build of the feature tables that reports, for each vehicle and view, what went in and what came out."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import floor_time
from telemetra.operators.features import AUDIO_VIEW, IMAGE_VIEW, SENSOR_VIEW, VIEWS, WINDOW_SECONDS
from telemetra.plans import feature_store as FS
from telemetra.plans.vehicle_data import sensor_points
from telemetra.sources.media import RAW_BUCKET, scan_media_documents, with_bucket_and_key
from telemetra.sources.tables import read_table

log = logging.getLogger(__name__)

COUNTS = ("inputs", "readable", "in_window", "rows_written")


def _counts(rows: DataFrame, **counts) -> DataFrame:
    """``rows`` summed up per vehicle and view; counts that aren't given are 0."""
    given = rows.select("vehicle_id", "view", *(counts.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS))
    return given.groupBy("vehicle_id", "view").agg(*(F.sum(c).alias(c) for c in COUNTS))


def raw_inputs(points: DataFrame, objects: DataFrame, docs: DataFrame, end: str, lookback_hours: int) -> DataFrame:
    """Per vehicle and view: raw inputs found, readable, and in the time window of a build.

    A vehicle without ``*.json`` objects has a row for the folders that it has, with zeros.
    """
    one = F.lit(1)
    sensor = _counts(points.withColumn("view", F.lit(SENSOR_VIEW.name)), inputs=one, readable=one,
                     in_window=FS.in_sensor_window(end, lookback_hours).cast("int"))
    view = F.when(F.col("kind") == "images", F.lit(IMAGE_VIEW.name)).when(F.col("kind") == "audio", F.lit(AUDIO_VIEW.name))
    keys = F.split("object_key", "/")
    listed = with_bucket_and_key(objects.select("path")).where((F.col("bucket") == RAW_BUCKET) & (F.size(keys) > 1)).select(
        "path", keys[0].alias("kind"), keys[1].alias("vehicle_id")).withColumn("view", view).where("view is not null")
    found = _counts(listed, inputs=F.col("path").endswith(".json").cast("int"))
    time = floor_time(F.coalesce("doc_ts", "modificationTime"), WINDOW_SECONDS)
    read = _counts(docs.where(F.col("bucket") == RAW_BUCKET).withColumn("view", view).where("view is not null"),
                   readable=one, in_window=FS.in_media_window(time, end, lookback_hours).cast("int"))
    return sensor.unionByName(found).unionByName(read)


def build_and_report(spark: SparkSession, views: dict[str, DataFrame], inputs: DataFrame, store_root: str,
                     vehicle_ids: list[str] | None = None) -> DataFrame:
    """Store each view and return a row for every vehicle and view, also where nothing was built.

    A view whose build fails is logged and counts as not written; the others are still built. ``inputs`` are those of
    :func:`raw_inputs`. With ``vehicle_ids`` only these vehicles are built and reported, known or not.
    """
    parts = inputs
    if vehicle_ids is not None:
        parts = parts.where(F.col("vehicle_id").isin(vehicle_ids))
    for name, rows in views.items():
        if vehicle_ids is not None:
            rows = rows.where(F.col("vehicle_id").isin(vehicle_ids))
        try:
            written = FS.build_features(spark, {name: rows}, store_root)
        except (PySparkException, Py4JJavaError):
            log.exception("the build of %s failed", name)
            continue
        parts = parts.unionByName(_counts(written, rows_written=F.col("rows_written")))
    wanted = (inputs.select("vehicle_id").distinct() if vehicle_ids is None
              else spark.createDataFrame([(v,) for v in dict.fromkeys(vehicle_ids)], "vehicle_id string"))
    every = wanted.select("vehicle_id", F.explode(F.array(*(F.lit(v.name) for v in VIEWS))).alias("view"))
    report = FS.materialize(_counts(parts.unionByName(_counts(every)), **{c: F.col(c) for c in COUNTS}).withColumn(
        "succeeded", F.col("rows_written") > 0))
    good, bad = report.agg(F.count_if("succeeded"), F.count_if(~F.col("succeeded"))).first()
    log.warning("feature builds: %d successful, %d failed", good, bad)
    return report


def feature_build_report_job(spark: SparkSession, source_dir: str, vehicle_ids: list[str] | None = None, end: str = FS.DEFAULT_END,
                             lookback_hours: int = FS.DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Build the feature tables for ``vehicle_ids``, or for every vehicle with raw data, and report each vehicle and view."""
    objects = read_table(spark, source_dir, "media_objects")
    points = FS.materialize(sensor_points(spark, source_dir))
    docs = FS.materialize(scan_media_documents(objects))
    views = FS.views_of_points(points, docs, end, lookback_hours)
    inputs = FS.materialize(raw_inputs(points, objects, docs, end, lookback_hours))
    return build_and_report(spark, views, inputs, FS.feature_store_root(spark, source_dir), vehicle_ids)

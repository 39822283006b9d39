"""Finding stored feature files that can't be read, and restoring their rows from the raw data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.features import VIEWS
from telemetra.plans.feature_store import materialize
from telemetra.sources.store import damaged_files, replace_partitions, table_exists

KEYS = ["vehicle_id", "event_timestamp"]
log = logging.getLogger(__name__)


def repair_features(spark: SparkSession, store_root: str, views: dict[str, DataFrame]) -> DataFrame:
    """Restore the rows of damaged files from ``views``, the same views computed from the raw data.

    Only the event dates with a damaged file are written; rows of their other files stay. Returns for each view and event date
    ``rows_stored`` (before any damage), ``rows_lost``, ``rows_after`` and ``values_after``, the feature values that are not null.
    A date that can't be restored to its number of rows is an error, and keeps its files.
    """
    report = None
    for view in VIEWS:
        path = f"{store_root}/{view.name}"
        if not table_exists(spark, path):
            continue
        listed = materialize(spark.read.parquet(f"{path}.files").groupBy("event_date").agg(F.sum("rows").alias("rows_stored")))
        lost = damaged_files(spark, path).collect()
        for file in lost:
            log.warning("%s/%s is damaged; it held %d rows", path, file["file"], file["rows"])
        if lost:
            _restore(spark, path, views[view.name], listed, lost)
        values = sum(F.count(f) for f in view.feature_names[1:]) + F.count(view.feature_names[0])
        after = spark.read.parquet(path).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_after"), values.alias("values_after"))
        gone = spark.createDataFrame([(r["event_date"], r["rows"]) for r in lost], "event_date date, rows long").groupBy("event_date").agg(F.sum("rows").alias("rows_lost"))
        part = listed.join(gone, "event_date", "left").join(after, "event_date", "left").select(
            F.lit(view.name).alias("view"), "event_date", "rows_stored", F.coalesce("rows_lost", F.lit(0)).alias("rows_lost"), "rows_after", "values_after")
        report = part if report is None else report.unionByName(part)
    return report if report is not None else spark.createDataFrame(
        [], "view string, event_date date, rows_stored long, rows_lost long, rows_after long, values_after long")


def _restore(spark: SparkSession, path: str, rebuilt: DataFrame, listed: DataFrame, lost: list) -> None:
    dates, names = sorted({r["event_date"] for r in lost}), tuple(f"/{r['file']}" for r in lost)
    table = spark.read.option("ignoreCorruptFiles", True).schema(spark.read.parquet(f"{path}.files").select("event_date").schema).parquet(path)
    good = [r[0] for r in table.where(F.col("event_date").isin(dates)).select(F.input_file_name()).distinct().collect()
            if not r[0].endswith(names)]
    fresh = rebuilt.withColumn("event_date", F.to_date("event_timestamp")).where(F.col("event_date").isin(dates))
    if good:
        kept = spark.read.option("basePath", path).parquet(*good).select(*fresh.columns)
        fresh = kept.unionByName(fresh.join(kept.select(*KEYS), KEYS, "left_anti"))
    whole = materialize(fresh)
    counts = whole.groupBy("event_date").count()
    short = listed.where(F.col("event_date").isin(dates)).join(counts, "event_date", "left").where("count is null or count != rows_stored").collect()
    if short:
        raise RuntimeError(f"{path}: the raw data don't give back all rows of " + ", ".join(str(r["event_date"]) for r in short))
    replace_partitions(spark, whole.hint("rebalance", "event_date"), path, "event_date")

"""Daily means of station series that are kept up to date as writes arrive.

Two tables lie below one store folder: ``points`` holds every point that was taken so far, ``means`` the mean of each series
and local day after every run that changed it; the newest row of a day replaces the older ones. A run reads only the
local days that its writes touch, and adds files for them. The points are stored last, so a run that stopped before
that is repeated in full and gives the same; one that finished is skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefmt import local_date
from telemetra.operators.timeseries import SERIES
from telemetra.plans.feature_store import materialize
from telemetra.session import source_tag, work_dir
from telemetra.sources.merged_table import MergedTable
from telemetra.sources.store import table_exists
from telemetra.sources.tables import read_table

CHANGES = ("run_date date, measurement string, location string, field string, local_date date, added bigint, revised bigint, "
           "mean double, points bigint")
_RUNS = "daily runs"

# Reference SQL (DuckDB, tables registered as views), for the time zone Asia/Seoul.
DAILY_MEAN_CHANGES_SQL = """
    WITH writes AS (
        SELECT *, CAST(timezone('UTC', written_at) AS DATE) AS run_date,
               CAST(timezone('Asia/Seoul', ts) AS DATE) AS local_date
        FROM weather_points),
    runs AS (SELECT DISTINCT run_date, measurement, location, field, local_date FROM writes),
    states AS (
        SELECT r.run_date, r.measurement, r.location, r.field, r.local_date, w.ts, arg_max(w.value, w.write_seq) AS value,
               arg_max(w.value, w.write_seq) FILTER (WHERE w.run_date < r.run_date) AS before,
               count(*) FILTER (WHERE w.run_date < r.run_date) = 0 AS is_new
        FROM runs r JOIN writes w ON w.measurement = r.measurement AND w.location IS NOT DISTINCT FROM r.location
            AND w.field = r.field AND w.local_date = r.local_date AND w.run_date <= r.run_date
        GROUP BY ALL)
    SELECT run_date, measurement, location, field, local_date, count(*) FILTER (WHERE is_new) AS added,
           count(*) FILTER (WHERE NOT is_new AND value IS DISTINCT FROM before) AS revised, avg(value) AS mean, count(*) AS points
    FROM states GROUP BY ALL HAVING added + revised > 0
"""


def _newest_writes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SERIES, "ts", "local_date").agg(
        F.max_by("value", "write_seq").alias("value"), F.max("write_seq").alias("write_seq"))


class DailyMeans:
    """The tables below ``root``. All runs of a store must use the same time zone."""

    def __init__(self, spark: SparkSession, root: str, zone: str):
        self.spark, self.root, self.zone = spark, root, zone
        self.points = MergedTable(spark, f"{root}/points", ["local_date"], _newest_writes)

    def refresh(self, writes: DataFrame, run_date: dt.date) -> None:
        """Take in the ``writes`` of one UTC day. Runs go in date order; a finished one isn't repeated."""
        if run_date.toordinal() <= self.points.applied(_RUNS):
            return
        new = materialize(_newest_writes(writes.withColumn("local_date", local_date(F.col("ts"), self.zone))))
        days = [r[0] for r in new.select("local_date").distinct().collect()]
        stored = self.points.read([f"local_date={day}" for day in days])
        both = new.withColumn("old", F.lit(False))
        if stored is not None:
            both = both.unionByName(stored.withColumn("old", F.lit(True)))
        states = both.groupBy(*SERIES, "local_date", "ts").agg(
            F.max_by("value", "write_seq").alias("value"), F.bool_or("old").alias("known"),
            F.max(F.when(F.col("old"), F.col("value"))).alias("before"))
        changes = states.groupBy(*SERIES, "local_date").agg(
            F.count_if(~F.col("known")).alias("added"),
            F.count_if(F.col("known") & ~F.col("value").eqNullSafe(F.col("before"))).alias("revised"),
            F.avg("value").alias("mean"), F.count(F.lit(1)).alias("points"),
        ).where("added + revised > 0").withColumn("run_date", F.lit(run_date))
        changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(f"{self.root}/means")
        self.points.append(new, _RUNS, run_date.toordinal())

    def changes(self) -> DataFrame:
        """What each run changed: one row for each run, series and local day."""
        names = [c.split()[0] for c in CHANGES.split(", ")]
        if not table_exists(self.spark, f"{self.root}/means"):
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(CHANGES).parquet(f"{self.root}/means").select(*names)

    def current(self) -> DataFrame:
        """The mean and the number of points of each series and local day."""
        newest = F.max_by(F.struct("mean", "points"), "run_date").alias("m")
        return self.changes().groupBy(*SERIES, "local_date").agg(newest).select(*SERIES, "local_date", "m.mean", "m.points")


def daily_means_refresh_job(spark: SparkSession, source_dir: str, zone: str = "Asia/Seoul", store_root: str | None = None) -> DataFrame:
    """Run the refresh for each UTC day with writes, in order, and return the changes of all runs.

    ``store_root`` names an existing store to go on with; by default a new one is filled.
    """
    store = DailyMeans(spark, store_root or work_dir(spark, "daily_means", source_tag(source_dir), uuid.uuid4().hex), zone)
    log = read_table(spark, source_dir, "weather_points")
    for (day,) in log.select(F.to_date("written_at")).distinct().orderBy(F.to_date("written_at")).collect():
        start = F.lit(day.isoformat()).cast("timestamp")
        store.refresh(log.where((F.col("written_at") >= start) & (F.col("written_at") < start + F.expr("interval 1 day"))), day)
    return store.changes()

"""The sensor point store: merging readings into points and reading them back.

A point is one ``(vehicle_id, ts)``. Readings of one point merge field by field:
each field takes its last non-null value in record order. The merge is a plain
``groupBy`` with ``max_by`` per field, so it is combined map-side, is idempotent
(replaying records changes nothing) and is keyed on the time as well as the
vehicle, which keeps a dominant vehicle spread over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.sources.events import SENSOR_FIELDS

POINT_KEYS = ("vehicle_id", "ts")


def with_field_order(readings: DataFrame) -> DataFrame:
    """Attach to each field the record order of its value (NULL when the value is NULL)."""
    return readings.select(
        *POINT_KEYS,
        *SENSOR_FIELDS,
        *[F.when(F.col(f).isNotNull(), F.col("ord")).alias(f"{f}_ord") for f in SENSOR_FIELDS],
    )


def merge_point_rows(rows: DataFrame) -> DataFrame:
    """Merge rows of ``with_field_order`` shape into one row per point (same shape)."""
    aggs = []
    for f in SENSOR_FIELDS:
        aggs.append(F.max_by(F.col(f), F.col(f"{f}_ord")).alias(f))
        aggs.append(F.max(F.col(f"{f}_ord")).alias(f"{f}_ord"))
    return rows.groupBy(*POINT_KEYS).agg(*aggs)


def visible_points(merged: DataFrame) -> DataFrame:
    """The public view of merged points: four fields, all-null points hidden."""
    any_value = F.lit(False)
    for f in SENSOR_FIELDS:
        any_value = any_value | F.col(f).isNotNull()
    return merged.where(any_value).select(*POINT_KEYS, *SENSOR_FIELDS)


def merge_points(readings_with_order: DataFrame) -> DataFrame:
    """Batch form of the sensor store: readings (with ``ord``) to merged points."""
    return visible_points(merge_point_rows(with_field_order(readings_with_order)))


def points_long(points: DataFrame) -> DataFrame:
    """One row per point and non-null field: ``(vehicle_id, field, ts, value double)``."""
    return (
        points.select(
            "vehicle_id", "ts",
            *[F.col(f).cast("double").alias(f) for f in SENSOR_FIELDS],
        )
        .unpivot(["vehicle_id", "ts"], list(SENSOR_FIELDS), "field", "value")
        .where(F.col("value").isNotNull())
        .select("vehicle_id", "field", "ts", "value")
    )


def limit_per_series(long_points: DataFrame, n: int = 1000, keys=("vehicle_id", "field"), order="ts") -> DataFrame:
    """The ``n`` earliest rows of every series.

    ``row_number() <= n`` over a partitioned window is planned with a
    ``WindowGroupLimit`` below the shuffle, so each map task forwards at most
    ``n`` rows per series and a hot series never ships more than ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return long_points.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def sensor_totals(points: DataFrame) -> DataFrame:
    """Whole-store totals with defaults on empty input (0 and 0.0)."""
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("lidar_points"), F.lit(0)).cast("bigint").alias("lidar_sum"),
        F.coalesce(F.min("speed"), F.lit(0.0)).alias("speed_min"),
        F.coalesce(F.max("speed"), F.lit(0.0)).alias("speed_max"),
    )


def field_values_in_range(points: DataFrame, start, stop) -> DataFrame:
    """Number of non-null field values of points with ``start <= ts < stop``."""
    n = F.lit(0)
    for f in SENSOR_FIELDS:
        n = n + F.col(f).isNotNull().cast("int")
    return points.where((F.col("ts") >= start) & (F.col("ts") < stop)).agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("value")
    )

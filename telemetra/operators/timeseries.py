"""Station time series: upserts from a write log, scans, pivots and windowed means.

A point is ``(measurement, location, field, ts, value)``. Windows are computed with
plain bucket arithmetic on microseconds (epoch-aligned, optionally shifted) or
with local calendar dates for named zones, so every aggregate is a single
``groupBy`` keyed by series and window (map-side combined).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timefmt import add_seconds, floor_time, local_date, local_midnight_utc

SERIES = ("measurement", "location", "field")
# Fields of the two station measurements, in column order of the wide form.
STATION_FIELDS = ("water_level", "water_temp", "air_temp", "humidity", "wind_speed")


def upsert_points(write_log: DataFrame, seq_col: str = "write_seq") -> DataFrame:
    """One stored value per series and time: the write with the greatest sequence wins.

    A null location is its own tag value. Replaying the log gives the same store.
    """
    return write_log.groupBy(*SERIES, "ts").agg(F.max_by("value", F.col(seq_col)).alias("value")).select(
        *SERIES, "ts", "value"
    )


def scan_series(points: DataFrame, start: Column, stop: Column, measurement: str, field: str,
                location: str | None = None) -> DataFrame:
    """Points with ``start <= ts < stop`` (bounds cut to whole seconds) and equal tags."""
    lo = F.date_trunc("second", start)
    hi = F.date_trunc("second", stop)
    cond = (F.col("ts") >= lo) & (F.col("ts") < hi) & (F.col("measurement") == measurement) & (F.col("field") == field)
    if location is not None:
        cond = cond & (F.col("location") == location)
    return points.where(cond).select(*SERIES, "ts", "value")


def pivot_fields(points: DataFrame, fields=STATION_FIELDS) -> DataFrame:
    """Long points to wide rows, one per ``(measurement, location, ts)`` with a column per field."""
    known = points.where(F.col("field").isin(list(fields)))
    return known.groupBy("measurement", "location", "ts").agg(
        *[F.first(F.when(F.col("field") == f, F.col("value")), ignorenulls=True).alias(f) for f in fields]
    )


def _means(points: DataFrame, start: Column, end: Column) -> DataFrame:
    return points.groupBy(*SERIES, start.alias("window_start"), end.alias("window_end")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("points")
    )


def windowed_means(points: DataFrame, every_seconds: int = 86400, offset_seconds: int = 0) -> DataFrame:
    """Tumbling means per series on epoch-aligned windows shifted by ``offset_seconds``.

    Only windows holding a point are emitted; each is labelled by both ends.
    """
    start = floor_time(F.col("ts"), every_seconds, offset_seconds)
    return _means(points, start, add_seconds(start, float(every_seconds)))


def daily_means_by_zone(points: DataFrame, zone: str) -> DataFrame:
    """Means per series and local calendar date in ``zone`` (23- or 25-hour days across DST)."""
    day = local_date(F.col("ts"), zone)
    g = points.groupBy(*SERIES, day.alias("local_date")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("points")
    )
    return g.select(
        *SERIES, "local_date",
        local_midnight_utc(F.col("local_date"), zone).alias("window_start"),
        local_midnight_utc(F.date_add("local_date", 1), zone).alias("window_end"),
        "mean", "points",
    )


def windowed_means_filled(points: DataFrame, start: str, stop: str, every_seconds: int = 86400) -> DataFrame:
    """Means over ``[start, stop)`` on epoch-aligned windows, empty windows kept.

    Series are those with a point in range. Each window overlapping the range
    is emitted with its labels clipped to the range; empty windows have a NULL
    mean and 0 points. The grid is generated per series with ``sequence`` (a
    generator on each series row, sized by the range), then left-joined to the
    aggregated means.
    """
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(stop).cast("timestamp")
    in_range = points.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    width_us = every_seconds * 1_000_000
    first_b = floor_time(lo, every_seconds)
    last_b = floor_time(add_seconds(hi, -1e-6), every_seconds)
    series = in_range.select(*SERIES).distinct()
    grid = series.select(
        *SERIES,
        F.explode(F.sequence(F.unix_micros(first_b), F.unix_micros(last_b), F.lit(width_us).cast("bigint"))).alias("_b"),
    )
    means = in_range.groupBy(*SERIES, F.unix_micros(floor_time(F.col("ts"), every_seconds)).alias("_b")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("points")
    )
    keys = [F.coalesce(F.col(c), F.lit("\u0000")) for c in SERIES]
    g = grid.withColumns({f"_k{i}": k for i, k in enumerate(keys)})
    m = means.withColumns({f"_k{i}": k for i, k in enumerate(keys)}).drop(*SERIES)
    joined = g.join(m, ["_k0", "_k1", "_k2", "_b"], "left")
    b = F.timestamp_micros(F.col("_b"))
    return joined.select(
        *SERIES,
        F.greatest(b, lo).alias("window_start"),
        F.least(F.timestamp_micros(F.col("_b") + F.lit(width_us)), hi).alias("window_end"),
        "mean",
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
    )


def time_grid(entities: DataFrame, end: Column, hours: int = 24, interval_minutes: int = 10,
              key: str = "vehicle_id") -> DataFrame:
    """Every entity crossed with ticks ``end - hours + k * interval`` up to ``end`` (both ends)."""
    if interval_minutes <= 0:
        raise ValueError("interval_minutes must be positive")
    start = add_seconds(end, -hours * 3600.0)
    ticks = F.sequence(start, end, F.make_dt_interval(F.lit(0), F.lit(0), F.lit(interval_minutes), F.lit(0)))
    return entities.select(key).distinct().select(key, F.explode(ticks).alias("tick"))


def aggregate_window(points: DataFrame, every_seconds: int, fn=F.avg, label: str = "stop",
                     offset_seconds: int = 0, keys=SERIES, value: str = "value") -> DataFrame:
    """Tumbling aggregate per series with any aggregate function.

    ``fn`` maps a value column to an aggregate column (``F.avg``, ``F.max``, ...).
    Windows are epoch-aligned (shifted by ``offset_seconds``); the row is
    labelled ``ts`` = window stop (default) or start, and carries both ends.
    """
    start = floor_time(F.col("ts"), every_seconds, offset_seconds)
    g = points.groupBy(*keys, start.alias("window_start")).agg(fn(F.col(value)).alias(value))
    g = g.withColumn("window_end", add_seconds(F.col("window_start"), float(every_seconds)))
    return g.withColumn("ts", F.col("window_end") if label == "stop" else F.col("window_start"))


def filter_time_range(df: DataFrame, start: Column | None = None, end: Column | None = None,
                      time_col: str = "ts") -> DataFrame:
    """Closed time range ``start <= t <= end``; each bound optional; rows without a time dropped."""
    out = df.where(F.col(time_col).isNotNull())
    if start is not None:
        out = out.where(F.col(time_col) >= start)
    if end is not None:
        out = out.where(F.col(time_col) <= end)
    return out


def unpivot_fields(wide: DataFrame, fields=STATION_FIELDS, ids=("measurement", "location", "ts")) -> DataFrame:
    """Inverse of :func:`pivot_fields`: one row per non-null field value."""
    present = [f for f in fields if f in wide.columns]
    return wide.unpivot(list(ids), present, "field", "value").where(F.col("value").isNotNull())

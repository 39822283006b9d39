"""Station time-series jobs over the write log of ``weather_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import timeseries as T
from telemetra.sources.tables import read_table


def stored_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.upsert_points(read_table(spark, source_dir, "weather_points"))


def upsert_weather_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_points(spark, source_dir)


def scan_series_job(spark: SparkSession, source_dir: str, start: str = "2026-03-09 00:00:00",
                    stop: str = "2026-03-16 00:00:00", measurement: str = "tide_gauge", field: str = "water_level",
                    location: str | None = None) -> DataFrame:
    return T.scan_series(stored_points(spark, source_dir), F.lit(start).cast("timestamp"),
                         F.lit(stop).cast("timestamp"), measurement, field, location)


def pivot_fields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.pivot_fields(stored_points(spark, source_dir))


def windowed_means_utc_job(spark: SparkSession, source_dir: str, every_seconds: int = 86400) -> DataFrame:
    return T.windowed_means(stored_points(spark, source_dir), every_seconds)


def windowed_means_filled_job(spark: SparkSession, source_dir: str, start: str = "2026-03-08 15:00:00",
                              stop: str = "2026-03-15 15:00:00", every_seconds: int = 86400) -> DataFrame:
    return T.windowed_means_filled(stored_points(spark, source_dir), start, stop, every_seconds)


def daily_means_offset_job(spark: SparkSession, source_dir: str, offset_hours: int = -9) -> DataFrame:
    return T.windowed_means(stored_points(spark, source_dir), 86400, offset_hours * 3600)


def daily_means_by_zone_job(spark: SparkSession, source_dir: str, zone: str = "Asia/Seoul") -> DataFrame:
    return T.daily_means_by_zone(stored_points(spark, source_dir), zone)


# Reference SQL (DuckDB, tables registered as views) for the station jobs; times in UTC.
_UPSERTED = """
    SELECT measurement, location, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value
    FROM weather_points GROUP BY measurement, location, field, ts
"""

UPSERTED_WEATHER_POINTS_SQL = _UPSERTED

HALF_OPEN_SERIES_SCAN_SQL = f"""
    SELECT measurement, location, field, ts, value FROM ({_UPSERTED})
    WHERE ts >= TIMESTAMP '2026-03-09 00:00:00' AND ts < TIMESTAMP '2026-03-16 00:00:00'
      AND measurement = 'tide_gauge' AND field = 'water_level'
"""

WIDE_STATION_ROWS_SQL = f"""
    SELECT measurement, location, ts,
           max(value) FILTER (WHERE field = 'water_level') AS water_level,
           max(value) FILTER (WHERE field = 'water_temp') AS water_temp,
           max(value) FILTER (WHERE field = 'air_temp') AS air_temp,
           max(value) FILTER (WHERE field = 'humidity') AS humidity,
           max(value) FILTER (WHERE field = 'wind_speed') AS wind_speed
    FROM ({_UPSERTED})
    WHERE field IN ('water_level', 'water_temp', 'air_temp', 'humidity', 'wind_speed')
    GROUP BY measurement, location, ts
"""


def _shifted_day_means_sql(offset_hours: int) -> str:
    off = offset_hours * 3600 * 1_000_000
    day = 86400 * 1_000_000
    start = f"make_timestamp(CAST(floor((epoch_us(ts) - ({off})) / {day}) * {day} + ({off}) AS BIGINT))"
    return f"""
    SELECT measurement, location, field, {start} AS window_start, {start} + INTERVAL 1 DAY AS window_end,
           avg(value) AS mean, count(*) AS points
    FROM ({_UPSERTED}) GROUP BY ALL
"""


UTC_DAILY_MEANS_SQL = _shifted_day_means_sql(0)
SHIFTED_DAILY_MEANS_SQL = _shifted_day_means_sql(-9)

SEOUL_LOCAL_DAY_MEANS_SQL = f"""
    SELECT measurement, location, field, CAST(timezone('Asia/Seoul', timezone('UTC', ts)) AS DATE) AS local_date,
           timezone('UTC', timezone('Asia/Seoul', CAST(local_date AS TIMESTAMP))) AS window_start,
           timezone('UTC', timezone('Asia/Seoul', CAST(local_date + 1 AS TIMESTAMP))) AS window_end,
           avg(value) AS mean, count(*) AS points
    FROM ({_UPSERTED}) GROUP BY measurement, location, field, local_date
"""

FILLED_DAILY_MEANS_SQL = f"""
    WITH p AS ({_UPSERTED}),
    r AS (SELECT * FROM p WHERE ts >= TIMESTAMP '2026-03-08 15:00:00' AND ts < TIMESTAMP '2026-03-15 15:00:00'),
    s AS (SELECT DISTINCT measurement, location, field FROM r),
    d AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-08 00:00:00', TIMESTAMP '2026-03-15 00:00:00', INTERVAL 1 DAY)) AS b)
    SELECT s.measurement, s.location, s.field,
           greatest(d.b, TIMESTAMP '2026-03-08 15:00:00') AS window_start,
           least(d.b + INTERVAL 1 DAY, TIMESTAMP '2026-03-15 15:00:00') AS window_end,
           avg(r.value) AS mean, count(r.value) AS points
    FROM s CROSS JOIN d
    LEFT JOIN r ON r.measurement = s.measurement AND r.location IS NOT DISTINCT FROM s.location AND r.field = s.field
               AND r.ts >= greatest(d.b, TIMESTAMP '2026-03-08 15:00:00')
               AND r.ts < least(d.b + INTERVAL 1 DAY, TIMESTAMP '2026-03-15 15:00:00')
    GROUP BY ALL
"""

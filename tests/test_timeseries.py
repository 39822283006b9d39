import datetime as dt

from telemetra.operators.timeseries import daily_means_by_zone, time_grid, upsert_points, windowed_means, windowed_means_filled
from pyspark.sql import functions as F

PTS = "measurement string, location string, field string, ts timestamp, value double"


def test_upsert_latest_write_wins(spark):
    log = spark.createDataFrame([
        (1, "m", None, "f", dt.datetime(2026, 3, 1), 1.0, dt.datetime(2026, 3, 1)),
        (2, "m", None, "f", dt.datetime(2026, 3, 1), 2.0, dt.datetime(2026, 2, 1)),
        (3, "m", "x", "f", dt.datetime(2026, 3, 1), -9999.0, dt.datetime(2026, 3, 1)),
    ], "write_seq bigint, measurement string, location string, field string, ts timestamp, value double, written_at timestamp")
    got = {r.location: r.value for r in upsert_points(log).collect()}
    assert got == {None: 2.0, "x": -9999.0}


def test_zone_days_across_dst(spark):
    pts = spark.createDataFrame([("m", "s", "f", dt.datetime(2026, 3, 8, 8, 30), 1.0),
                                 ("m", "s", "f", dt.datetime(2026, 3, 9, 6, 59), 3.0)], PTS)
    got = daily_means_by_zone(pts, "America/Los_Angeles").collect()
    assert len(got) == 1
    r = got[0]
    assert r.window_start == dt.datetime(2026, 3, 8, 8) and r.window_end == dt.datetime(2026, 3, 9, 7)
    assert r.mean == 2.0 and r.points == 2


def test_seoul_zone_equals_offset(spark):
    rows = [("m", "s", "f", dt.datetime(2026, 3, 1) + dt.timedelta(hours=5 * i), float(i)) for i in range(40)]
    pts = spark.createDataFrame(rows, PTS)
    a = sorted((r.window_start, r.mean, r.points) for r in daily_means_by_zone(pts, "Asia/Seoul").collect())
    b = sorted((r.window_start, r.mean, r.points) for r in windowed_means(pts, 86400, -9 * 3600).collect())
    assert a == b and a[0][0] == dt.datetime(2026, 2, 28, 15)


def test_filled_windows_clip_and_keep_empty(spark):
    pts = spark.createDataFrame([("m", "s", "f", dt.datetime(2026, 3, 10, 12), 4.0),
                                 ("m", "s", "f", dt.datetime(2026, 3, 20, 12), 9.0)], PTS)
    got = sorted(windowed_means_filled(pts, "2026-03-08 15:00:00", "2026-03-11 15:00:00").collect(), key=lambda r: r.window_start)
    assert [r.window_start for r in got] == [dt.datetime(2026, 3, 8, 15), dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 11)]
    assert got[-1].window_end == dt.datetime(2026, 3, 11, 15)
    assert [r.points for r in got] == [0, 0, 1, 0] and got[2].mean == 4.0 and got[0].mean is None


def test_time_grid_counts(spark):
    v = spark.createDataFrame([("a",), ("b",), ("a",)], "vehicle_id string")
    end = F.lit("2026-04-06 00:00:00").cast("timestamp")
    assert time_grid(v, end, 24, 720).count() == 6
    assert time_grid(v, end, 24, 10).count() == 290
